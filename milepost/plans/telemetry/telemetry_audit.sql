WITH compared AS (
    SELECT *,
           max(ts_ms) OVER (PARTITION BY car_id ORDER BY seq) AS newest_ms,
           lag(distance) OVER (PARTITION BY car_id, has_odometer ORDER BY ts_ms, distance) AS previous_distance
    FROM (SELECT *, ts_ms IS NOT NULL AND coalesce(isfinite(distance), false) AS has_odometer FROM car_readings)
    WHERE car_id IS NOT NULL
)
SELECT car_id, count(*) AS readings,
       count(*) FILTER (speed IS NULL OR NOT has_odometer) AS incomplete,
       count(*) FILTER (speed < 0 OR speed > 100) AS bad_speeds,
       count(*) FILTER (ts_ms < newest_ms) AS out_of_order,
       count(*) FILTER (has_odometer AND distance < previous_distance) AS odometer_drops
FROM compared
GROUP BY car_id
