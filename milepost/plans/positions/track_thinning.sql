WITH RECURSIVE fixes AS MATERIALIZED (
    SELECT *, lon::DOUBLE AS lon2, lat::DOUBLE AS lat2, row_number() OVER (PARTITION BY car_id ORDER BY seq) AS n
    FROM car_positions
    WHERE car_id IS NOT NULL AND lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
), walk AS (
    SELECT car_id, n, seq AS seq1, lon2 AS lon1, lat2 AS lat1, NULL::BIGINT AS anchor_seq, 0::DOUBLE AS km
    FROM fixes
    WHERE n = 1
    UNION ALL
    SELECT car_id, n, if(km > 0.5, seq, seq1), if(km > 0.5, lon2, lon1), if(km > 0.5, lat2, lat1), seq1, km
    FROM (
        SELECT f.*, seq1, lon1, lat1,
               110.25 * sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * cos(radians(lat2))) ** 2) AS km
        FROM walk w JOIN fixes f ON f.car_id = w.car_id AND f.n = w.n + 1
    )
)
SELECT seq, car_id, ts, lon, lat, anchor_seq, km
FROM walk JOIN fixes USING (car_id, n)
WHERE km > 0.5
