SELECT DISTINCT trip_id, start_ts::DATE AS start_day, car_id, start_ts, end_ts,
       start_lon, start_lat, end_lon, end_lat
FROM trips
