WITH events AS (
    SELECT *
    FROM (
        SELECT true AS is_fix, *, epoch_us(ts)::HUGEINT AS time FROM car_positions
        UNION ALL BY NAME
        SELECT false AS is_fix, *, ts_ms::HUGEINT * 1000 AS time FROM car_readings
    )
    WHERE car_id IS NOT NULL AND time IS NOT NULL
), newest AS (
    SELECT batch_no,
           max(max(time) FILTER (is_fix)) OVER earlier AS fix_time,
           max(max(time) FILTER (NOT is_fix)) OVER earlier AS reading_time
    FROM events
    GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), kept AS (
    SELECT events.*
    FROM events JOIN newest USING (batch_no)
    WHERE fix_time IS NULL OR reading_time IS NULL OR time > least(fix_time, reading_time) - 600000000
)
SELECT f.seq AS fix_seq, r.seq AS reading_seq, f.car_id, f.ts, f.lon, f.lat, r.speed,
       greatest(f.batch_no, r.batch_no) AS joined_by
FROM kept f JOIN kept r ON r.car_id = f.car_id AND r.time BETWEEN f.time - 2000000 AND f.time
WHERE f.is_fix AND NOT r.is_fix
