WITH located AS (
    SELECT *, lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41 AS inside
    FROM car_positions
    WHERE car_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND NOT (lon = 0 AND lat = 0)
)
SELECT seq, car_id, ts, CASE WHEN inside THEN 'enter' ELSE 'leave' END AS crossing,
       lag(seq) OVER track AS previous_seq
FROM located
WINDOW track AS (PARTITION BY car_id ORDER BY ts, seq)
QUALIFY inside <> lag(inside) OVER track
