WITH RECURSIVE city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
), ends AS (
    SELECT {'x': floor((lon1 + 74.05) / 0.0014)::INT, 'y': floor((41 - lat1) / 0.00125)::INT} AS a,
           {'x': floor((lon2 + 74.05) / 0.0014)::INT, 'y': floor((41 - lat2) / 0.00125)::INT} AS b
    FROM city_trips
), walk AS (
    SELECT west.x AS x, west.y AS y, west, east, (east.y - west.y) / (east.x - west.x + 1e-8) AS m
    FROM (SELECT if(a.x <= b.x, a, b) AS west, if(a.x <= b.x, b, a) AS east FROM ends)
    UNION ALL
    SELECT x + CASE WHEN at_corner THEN 1 WHEN s * v < s * y THEN 1 ELSE 0 END,
           y + CASE WHEN at_corner THEN s WHEN s * v < s * y THEN 0 ELSE s END, west, east, m
    FROM (
        SELECT *, if(m > 0, 1, -1) AS s, (x - west.x + 0.5::DOUBLE) * m + west.y - 0.5 * s AS v,
               y - 0.05::DOUBLE < v AND v < y + 0.05::DOUBLE AS at_corner
        FROM walk
        WHERE x < east.x OR y <> east.y
    )
)
SELECT x + 250 * y AS cell_id, count(*) AS trips
FROM walk
GROUP BY cell_id
