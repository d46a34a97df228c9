SELECT seq,
       CASE WHEN car_id IS NULL OR speed IS NULL OR ts_ms IS NULL OR speed < 0 OR speed > 100 THEN 'invalid'
            WHEN speed = 0 THEN 'stopped'
            WHEN speed > 80 THEN 'speeding'
            ELSE 'moving' END AS route,
       car_id, speed, ts_ms
FROM car_readings
