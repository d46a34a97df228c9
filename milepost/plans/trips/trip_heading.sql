WITH city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
)
SELECT (floor(degrees(atan2(lat1 - lat2, (lon2 - lon1) * cos(radians(lat1)))))::INT + 360) % 360 AS heading,
       count(*) AS trips
FROM city_trips
WHERE lon1 <> lon2 OR lat1 <> lat2
GROUP BY heading
