WITH starts AS (
    SELECT DISTINCT trip_id, car_id, start_ts, start_lon::DOUBLE AS lon, start_lat::DOUBLE AS lat
    FROM trips
    WHERE start_ts IS NOT NULL AND start_lon::DOUBLE BETWEEN -74.05 AND -73.7 AND start_lat::DOUBLE BETWEEN 40.5 AND 41
), fixes AS (
    SELECT seq, car_id, ts, lon::DOUBLE AS lon, lat::DOUBLE AS lat
    FROM car_positions
    WHERE car_id IS NOT NULL AND lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
), nearest AS (
    SELECT trip_id, seq AS fix_seq, f.car_id AS near_car_id,
           110.25 * sqrt((s.lat - f.lat) ^ 2 + ((s.lon - f.lon) * cos(radians(s.lat))) ^ 2) AS km
    FROM starts s JOIN fixes f ON ts BETWEEN start_ts - INTERVAL 60 SECOND AND start_ts
    WHERE f.car_id IS DISTINCT FROM s.car_id
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY km, seq) = 1
)
SELECT trip_id, fix_seq, near_car_id, km FROM starts LEFT JOIN nearest USING (trip_id)
