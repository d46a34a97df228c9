WITH RECURSIVE city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
), moves AS MATERIALIZED (
    SELECT floor((lon1 + 74.05) / 0.0014)::INT + 250 * floor((41 - lat1) / 0.00125)::INT AS source,
           floor((lon2 + 74.05) / 0.0014)::INT + 250 * floor((41 - lat2) / 0.00125)::INT AS target,
           count(*) OVER (PARTITION BY source) AS starts
    FROM city_trips
), cells AS MATERIALIZED (
    SELECT cell_id, count(*) OVER () AS n FROM (SELECT source AS cell_id FROM moves UNION SELECT target FROM moves)
), scores AS (
    SELECT 0 AS iteration, cell_id, n, 1 / n AS score FROM cells
    UNION ALL
    SELECT iteration + 1, cell_id, n,
           0.15::DOUBLE / n + 0.85 * (coalesce(carried, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores WHERE cell_id NOT IN (SELECT source FROM moves)) / n)
    FROM scores LEFT JOIN (
        SELECT target AS cell_id, sum(score / starts) AS carried
        FROM moves JOIN scores ON source = scores.cell_id
        GROUP BY target
    ) USING (cell_id)
    WHERE iteration < 20
)
SELECT cell_id, score FROM scores WHERE iteration = 20
