WITH points AS (
    SELECT unnest(['start', 'end']) AS kind,
           unnest([start_lon, end_lon]) AS lon, unnest([start_lat, end_lat]) AS lat
    FROM (SELECT DISTINCT * FROM trips)
), on_grid AS (
    SELECT *, floor((lon::DOUBLE + 74.05) / 0.0014)::INT AS x, floor((41 - lat::DOUBLE) / 0.00125)::INT AS y
    FROM points
    WHERE lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT x + 250 * y AS cell_id,
       (-(74.05 - x * 0.0014::DOUBLE - 0.0007))::FLOAT AS center_lon,
       (41 - y * 0.00125::DOUBLE - 0.000625)::FLOAT AS center_lat,
       count(*) FILTER (kind = 'start') AS starts, count(*) FILTER (kind = 'end') AS ends
FROM on_grid
GROUP BY x, y
