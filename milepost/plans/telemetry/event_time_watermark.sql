WITH watermarks AS (
    SELECT batch_no, after_it, lag(after_it) OVER (ORDER BY batch_no) AS before_it
    FROM (
        SELECT batch_no, max(max(ts_ms)) OVER (ORDER BY batch_no) - 1 AS after_it
        FROM car_readings
        GROUP BY batch_no
    )
)
SELECT batch_no, count(*) AS readings, count(*) FILTER (ts_ms IS NULL) AS untimed, after_it AS watermark_ms,
       count(*) FILTER (ts_ms <= before_it) AS late
FROM car_readings JOIN watermarks USING (batch_no)
GROUP BY batch_no, after_it
