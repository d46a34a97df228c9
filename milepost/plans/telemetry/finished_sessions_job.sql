WITH timed AS (
    SELECT * FROM car_readings WHERE car_id IS NOT NULL AND ts_ms IS NOT NULL
), watermarks AS (
    SELECT batch_no, after_it, lag(after_it) OVER (ORDER BY batch_no) AS before_it
    FROM (SELECT batch_no, max(max(ts_ms)) OVER (ORDER BY batch_no) - 600000 AS after_it FROM timed GROUP BY batch_no)
), gaps AS (
    SELECT car_id, ts_ms, speed, ts_ms - lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) AS gap
    FROM timed JOIN watermarks USING (batch_no)
    WHERE before_it IS NULL OR ts_ms > before_it
), sessions AS (
    SELECT car_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS readings, max(speed) AS top_speed
    FROM (SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY car_id ORDER BY ts_ms) AS session_no FROM gaps)
    GROUP BY car_id, session_no
)
SELECT sessions.*, min(batch_no) AS closed_by
FROM sessions JOIN watermarks ON after_it >= last_ts_ms + 60000
GROUP BY ALL
