-- The sorted lengths whose quantiles approx_trip_length_quantiles estimates.
WITH city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
)
SELECT hour(start_ts) AS start_hour,
       list_sort(list(110.25 * sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * cos(radians(lat2))) ** 2))) AS lengths_km
FROM city_trips
WHERE start_ts IS NOT NULL
GROUP BY start_hour
