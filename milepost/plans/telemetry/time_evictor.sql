SELECT seq, car_id, ts_ms, count(*) OVER recent AS kept, max(speed) OVER recent AS top_speed
FROM car_readings
WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ts_ms IS NOT NULL
WINDOW recent AS (PARTITION BY car_id ORDER BY ts_ms RANGE 9999 PRECEDING)
