SELECT trip_id, t.car_id, count(*) AS readings, max(speed) AS top_speed,
       first(seq ORDER BY speed DESC, seq) AS top_seq, first(ts_ms ORDER BY speed DESC, seq) AS top_ts_ms
FROM (SELECT DISTINCT * FROM trips) t JOIN car_readings r
  ON r.car_id = t.car_id AND ts_ms::HUGEINT * 1000 BETWEEN epoch_us(start_ts) AND epoch_us(end_ts)
WHERE speed BETWEEN 0 AND 100
GROUP BY trip_id, t.car_id
