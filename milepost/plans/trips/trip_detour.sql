WITH tracks AS (
    SELECT trip_id, ts, seq, lon::DOUBLE AS lon2, lat::DOUBLE AS lat2,
           lag(lon2) OVER track AS lon1, lag(lat2) OVER track AS lat1,
           first_value(lon2) OVER track AS lon0, first_value(lat2) OVER track AS lat0
    FROM (SELECT DISTINCT * FROM trips) t
    JOIN car_positions f ON f.car_id = t.car_id AND ts BETWEEN start_ts AND end_ts
    WHERE lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
    WINDOW track AS (PARTITION BY trip_id ORDER BY ts, seq)
)
SELECT trip_id, count(*) AS fixes,
       sum(110.25 * sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * cos(radians(lat2))) ** 2)) AS track_km,
       last(110.25 * sqrt((lat2 - lat0) ** 2 + ((lon2 - lon0) * cos(radians(lat2))) ** 2) ORDER BY ts, seq)
           AS direct_km,
       track_km / nullif(direct_km, 0) AS detour
FROM tracks
GROUP BY trip_id
HAVING count(*) >= 2
