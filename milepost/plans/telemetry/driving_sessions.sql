WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) AS gap
    FROM car_readings
    WHERE car_id IS NOT NULL AND ts_ms IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY car_id ORDER BY ts_ms) AS session_no FROM gaps
)
SELECT car_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS readings, max(speed) AS top_speed
FROM numbered
GROUP BY car_id, session_no
