WITH widened AS (
    SELECT DISTINCT *, start_lon::DOUBLE AS lon1, start_lat::DOUBLE AS lat1,
           end_lon::DOUBLE AS lon2, end_lat::DOUBLE AS lat2,
           isfinite(lon1 + lat1 + lon2 + lat2)
               AND abs(lon1) <= 180 AND abs(lon2) <= 180 AND abs(lat1) <= 90 AND abs(lat2) <= 90 AS on_earth
    FROM trips
)
SELECT trip_id,
       CASE WHEN on_earth THEN
           110.25 * sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * cos(radians(lat2))) ** 2)
       END AS km,
       CASE WHEN on_earth THEN
           110.25 * sqrt((end_lat - start_lat)::DOUBLE ** 2 + ((end_lon - start_lon)::DOUBLE * cos(lat2)) ** 2)
       END AS legacy_km
FROM widened
