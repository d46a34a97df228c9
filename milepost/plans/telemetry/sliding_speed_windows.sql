SELECT car_id, window_start_ms, count(*) AS readings, max(speed) AS top_speed,
       first(seq ORDER BY speed DESC, seq) AS top_seq
FROM (
    SELECT *, ts_ms - (ts_ms % 5000 + 5000) % 5000 - unnest([0, 5000]) AS window_start_ms
    FROM car_readings
    WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ts_ms IS NOT NULL
)
GROUP BY car_id, window_start_ms
