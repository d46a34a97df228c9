WITH city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
)
SELECT CASE WHEN lon1 = lon2 AND lat1 = lat2 THEN 359
            ELSE trunc(degrees(atan2(lat2 - lat1, (lon2 - lon1) * cos(lat1))))::INT + 179 END AS heading,
       count(*) AS trips
FROM city_trips
GROUP BY heading
