WITH points AS (
    SELECT unnest(['start', 'end']) AS kind, unnest([start_ts, end_ts]) AS ts,
           unnest([start_lon, end_lon]) AS lon, unnest([start_lat, end_lat]) AS lat
    FROM (SELECT DISTINCT * FROM trips)
), on_grid AS (
    SELECT *, floor((lon::DOUBLE + 74.05) / 0.0014)::INT AS x, floor((41 - lat::DOUBLE) / 0.00125)::INT AS y
    FROM points
    WHERE lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
)
SELECT window_start, x + 250 * y AS cell_id, kind, count(*) AS trips,
       (-(74.05 - x * 0.0014::DOUBLE - 0.0007))::FLOAT AS center_lon,
       (41 - y * 0.00125::DOUBLE - 0.000625)::FLOAT AS center_lat
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start FROM on_grid)
WHERE ts IS NOT NULL
GROUP BY window_start, x, y, kind
HAVING count(*) >= 2
