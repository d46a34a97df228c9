SELECT r.seq, r.car_id, r.ts_ms, max(m.mark_ms) AS promised_ms, max(m.mark_ms) - r.ts_ms AS behind_ms
FROM car_readings r JOIN car_marks m ON m.car_id = r.car_id AND m.after_seq < r.seq AND m.mark_ms >= r.ts_ms
GROUP BY r.seq, r.car_id, r.ts_ms
