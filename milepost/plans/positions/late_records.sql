WITH watermarks AS (
    SELECT batch_no, after_it, lag(after_it) OVER (ORDER BY batch_no) AS before_it
    FROM (
        SELECT batch_no, max(max(ts)) OVER (ORDER BY batch_no) - INTERVAL 1 MINUTE AS after_it
        FROM car_positions
        GROUP BY batch_no
    )
)
SELECT seq, batch_no, ts, before_it AS watermark,
       CASE WHEN ts IS NULL THEN 'untimed' WHEN ts <= before_it THEN 'late' ELSE 'on_time' END AS status
FROM car_positions JOIN watermarks USING (batch_no)
