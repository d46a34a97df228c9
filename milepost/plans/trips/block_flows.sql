WITH city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
)
SELECT floor((lon1 + 74.05) / 0.0014)::INT // 10 + 25 * (floor((41 - lat1) / 0.00125)::INT // 10) AS from_block,
       floor((lon2 + 74.05) / 0.0014)::INT // 10 + 25 * (floor((41 - lat2) / 0.00125)::INT // 10) AS to_block,
       count(*) AS trips,
       avg(110.25 * sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * cos(radians(lat2))) ** 2)) AS mean_km,
       avg((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) FILTER (end_ts > start_ts) AS mean_seconds
FROM city_trips
GROUP BY from_block, to_block
