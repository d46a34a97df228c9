SELECT 'fix' AS kind, seq AS source_id, car_id, ts, lon, lat FROM car_positions
UNION ALL
SELECT 'start', trip_id, car_id, start_ts, start_lon, start_lat FROM trips
UNION ALL
SELECT 'end', trip_id, car_id, end_ts, end_lon, end_lat FROM trips
