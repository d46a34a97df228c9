WITH RECURSIVE complete AS MATERIALIZED (
    SELECT *, max(ts_ms) OVER (PARTITION BY car_id ORDER BY seq) AS newest_ms
    FROM car_readings
    WHERE car_id IS NOT NULL AND speed IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(distance)
), anchors AS (
    SELECT car_id, min(seq) AS seq, arg_min(distance, seq) AS distance, NULL::BIGINT AS newest_ms
    FROM complete
    GROUP BY car_id
    UNION ALL
    SELECT r.car_id, min(r.seq), arg_min(r.distance, r.seq), arg_min(r.newest_ms, r.seq)
    FROM anchors a JOIN complete r ON r.car_id = a.car_id AND r.seq > a.seq AND r.distance - a.distance > 50
    GROUP BY r.car_id
)
SELECT a.car_id, a.seq AS fire_seq, r.seq AS top_seq, r.speed, r.distance, r.ts_ms
FROM anchors a JOIN complete r ON r.car_id = a.car_id AND r.seq <= a.seq AND r.ts_ms > a.newest_ms - 10
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY r.speed DESC, r.seq) = 1
