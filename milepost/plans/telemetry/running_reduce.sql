SELECT seq, car_id, speed,
       list_reduce(
           list(speed::DOUBLE) OVER (PARTITION BY car_id ORDER BY seq),
           lambda so_far, newest: 0.9 * so_far + 0.1 * newest
       ) AS smoothed_speed
FROM car_readings
WHERE car_id IS NOT NULL AND speed IS NOT NULL
