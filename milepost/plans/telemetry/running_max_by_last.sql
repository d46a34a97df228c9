SELECT seq, car_id, top.seq AS top_seq, top.speed AS top_speed, top.ts_ms AS top_ts_ms
FROM (
    SELECT *, max({'speed': speed, 'seq': seq, 'ts_ms': ts_ms}) OVER (PARTITION BY car_id ORDER BY seq) AS top
    FROM car_readings
    WHERE car_id IS NOT NULL AND speed IS NOT NULL
)
