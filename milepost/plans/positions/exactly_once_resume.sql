SELECT seq, car_id, ts,
       CASE WHEN car_id IS NOT NULL THEN row_number() OVER (PARTITION BY car_id ORDER BY seq) END AS fix_no
FROM car_positions
