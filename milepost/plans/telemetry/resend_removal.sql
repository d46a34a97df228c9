SELECT min(seq) AS seq, car_id, speed, distance, ts_ms
FROM car_readings
GROUP BY car_id, speed, distance, ts_ms
