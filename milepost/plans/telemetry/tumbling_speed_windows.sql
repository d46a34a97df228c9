SELECT car_id, ts_ms - (ts_ms % 60000 + 60000) % 60000 AS window_start_ms, count(*) AS readings,
       min(speed) AS min_speed, max(speed) AS top_speed, avg(speed) AS mean_speed
FROM car_readings
WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY car_id, window_start_ms
