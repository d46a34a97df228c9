SELECT seq, ts_ms, car_id, row_number() OVER (ORDER BY ts_ms NULLS LAST, car_id NULLS LAST, seq) AS place
FROM car_readings
