-- What approx_cars_per_cell estimates.
SELECT floor((lon::DOUBLE + 74.05) / 0.0014)::INT + 250 * floor((41 - lat::DOUBLE) / 0.00125)::INT AS cell_id,
       count(*) AS fixes, count(DISTINCT car_id) AS cars
FROM car_positions
WHERE car_id IS NOT NULL AND lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
GROUP BY cell_id
