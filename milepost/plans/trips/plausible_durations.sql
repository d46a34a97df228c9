-- The trips that trip_duration_model learns from or predicts.
WITH city_trips AS (
    SELECT DISTINCT trip_id, car_id, start_ts, end_ts,
           start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1, end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2
    FROM trips
    WHERE lon1 BETWEEN -74.05 AND -73.7 AND lat1 BETWEEN 40.5 AND 41
      AND lon2 BETWEEN -74.05 AND -73.7 AND lat2 BETWEEN 40.5 AND 41
)
SELECT trip_id, epoch(end_ts - start_ts) AS actual_seconds, start_ts >= '2025-03-06' AS is_held_out
FROM city_trips
WHERE actual_seconds BETWEEN 1 AND 10800
