SELECT seq, car_id, ts_ms, speed AS speed_kmh, speed - 80 AS excess_kmh
FROM car_readings
WHERE speed > 80 AND speed <= 100
