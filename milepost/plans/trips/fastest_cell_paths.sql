WITH RECURSIVE city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
), moves AS MATERIALIZED (
    SELECT floor((lon1 + 74.05) / 0.0014)::INT + 250 * floor((41 - lat1) / 0.00125)::INT AS source,
           floor((lon2 + 74.05) / 0.0014)::INT + 250 * floor((41 - lat2) / 0.00125)::INT AS target,
           (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS duration
    FROM city_trips
    WHERE duration >= 1
), paths(cell_id, seconds, legs) USING KEY (cell_id) AS (
    (SELECT source, 0::BIGINT, 0 FROM moves GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
    UNION ALL
    SELECT target, min(p.seconds + duration), min(p.legs) + 1
    FROM paths p JOIN moves ON source = p.cell_id LEFT JOIN recurring.paths known ON known.cell_id = target
    WHERE known.seconds IS NULL OR p.seconds + duration < known.seconds
    GROUP BY target
)
SELECT cell_id, seconds, legs FROM paths
