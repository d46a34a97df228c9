SELECT seq, car_id, ts_ms, (count(*) OVER last_ten)::INT AS frame_rows, avg(speed) OVER last_ten AS mean_speed
FROM car_readings
WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ts_ms IS NOT NULL
WINDOW last_ten AS (PARTITION BY car_id ORDER BY ts_ms, seq ROWS 9 PRECEDING)
