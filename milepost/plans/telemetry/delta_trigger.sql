WITH RECURSIVE odometer AS MATERIALIZED (
    SELECT seq, car_id, distance FROM car_readings WHERE car_id IS NOT NULL AND isfinite(distance)
), anchors AS (
    SELECT min(seq) AS seq, car_id, arg_min(distance, seq) AS distance,
           0::BIGINT AS firing_no, NULL::BIGINT AS anchor_seq, NULL::DOUBLE AS anchor_distance
    FROM odometer
    GROUP BY car_id
    UNION ALL
    SELECT min(r.seq), a.car_id, arg_min(r.distance, r.seq), a.firing_no + 1, a.seq, a.distance
    FROM anchors a JOIN odometer r ON r.car_id = a.car_id AND r.seq > a.seq AND r.distance - a.distance > 50
    GROUP BY a.car_id, a.firing_no, a.seq, a.distance
)
SELECT seq, car_id, firing_no, anchor_seq, distance - anchor_distance AS delta
FROM anchors
WHERE firing_no > 0
