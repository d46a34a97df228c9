WITH flushed AS (
    SELECT r.seq, r.car_id, r.ts_ms, r.speed, min((m.after_seq, m.mark_id))[2] AS mark_id
    FROM car_readings r JOIN car_marks m ON m.car_id = r.car_id AND m.after_seq >= r.seq AND m.mark_ms >= r.ts_ms
    GROUP BY r.seq, r.car_id, r.ts_ms, r.speed
)
SELECT mark_id, car_id, count(*) AS readings, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       max(speed) AS top_speed
FROM flushed
GROUP BY mark_id, car_id
