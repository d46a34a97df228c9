WITH timed AS (
    SELECT * FROM car_readings WHERE car_id IS NOT NULL AND ts_ms IS NOT NULL
), watermarks AS (
    SELECT batch_no, after_it, lag(after_it) OVER (ORDER BY batch_no) AS before_it
    FROM (
        SELECT batch_no, max(max(ts_ms)) OVER (ORDER BY batch_no) - 1 AS after_it
        FROM timed
        GROUP BY batch_no
    )
), kept AS (
    SELECT DISTINCT car_id, ts_ms
    FROM timed JOIN watermarks USING (batch_no)
    WHERE before_it IS NULL OR ts_ms > before_it
)
SELECT car_id, ts_ms AS last_ts_ms, ts_ms + 300000 AS alert_ms
FROM (SELECT *, lead(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms) AS next_ms FROM kept)
WHERE (next_ms IS NULL OR next_ms > alert_ms) AND alert_ms <= (SELECT max(after_it) FROM watermarks)
