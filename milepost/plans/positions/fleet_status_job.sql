WITH fixes AS (
    SELECT car_id, seq AS fix_seq, ts, lon, lat
    FROM car_positions
    WHERE car_id IS NOT NULL AND ts IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND (lon != 0 OR lat != 0)
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, seq DESC) = 1
), readings AS (
    SELECT car_id, seq AS reading_seq, ts_ms, speed
    FROM car_readings
    WHERE car_id IS NOT NULL AND ts_ms IS NOT NULL AND speed BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY ts_ms DESC, seq DESC) = 1
)
SELECT car_id, fix_seq, ts, lon, lat,
       CASE WHEN lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
            THEN (floor((lon::DOUBLE + 74.05) / 0.0014) + 250 * floor((41 - lat::DOUBLE) / 0.00125))::INT END AS cell_id,
       reading_seq, ts_ms, speed
FROM fixes FULL JOIN readings USING (car_id)
