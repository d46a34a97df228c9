SELECT car_id,
       list_reduce(list(speed::DOUBLE ORDER BY seq), lambda so_far, newest: 0.9 * so_far + 0.1 * newest)
           AS smoothed_speed,
       count(*) AS readings, max(seq) AS last_seq
FROM car_readings
WHERE car_id IS NOT NULL AND speed IS NOT NULL
GROUP BY car_id
