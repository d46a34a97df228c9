SELECT seq, car_id,
       coalesce(lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41, false) AS in_city
FROM car_positions
