-- The starts that demand_forecast counts and trip_start_clusters groups.
SELECT DISTINCT trip_id, start_ts, start_lon::DOUBLE AS lon, start_lat::DOUBLE AS lat,
       floor((lon + 74.05) / 0.0014)::INT // 50 + 5 * (floor((41 - lat) / 0.00125)::INT // 50) AS block_id
FROM trips
WHERE lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41
