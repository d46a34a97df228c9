WITH timed AS (
    SELECT * FROM car_positions WHERE car_id IS NOT NULL AND ts IS NOT NULL
), watermarks AS (
    SELECT batch_no, after_it, lag(after_it) OVER (ORDER BY batch_no) AS before_it
    FROM (
        SELECT batch_no, max(max(ts)) OVER (ORDER BY batch_no) - INTERVAL 10 MINUTE AS after_it
        FROM timed
        GROUP BY batch_no
    )
), kept AS (
    SELECT timed.* FROM timed JOIN watermarks USING (batch_no) WHERE before_it IS NULL OR ts > before_it
)
SELECT seq, car_id, ts, row_number() OVER (PARTITION BY car_id ORDER BY ts, seq) AS place,
       min(w.batch_no) AS released_by
FROM kept JOIN watermarks w ON w.batch_no >= kept.batch_no AND w.after_it >= ts
GROUP BY seq, car_id, ts
