SELECT car_id, ts_ms - (ts_ms % 86400000 + 86400000) % 86400000 AS day_start_ms, count(*) AS readings,
       avg(speed) AS mean_speed, max(speed) AS top_speed, count(DISTINCT batch_no)::INT AS deliveries
FROM car_readings
WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY car_id, day_start_ms
