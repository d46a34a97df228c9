SELECT f.seq AS fix_seq, r.seq AS reading_seq, f.car_id, ts, lon, lat, speed
FROM car_positions f JOIN car_readings r
  ON r.car_id = f.car_id AND r.ts_ms::HUGEINT * 1000 BETWEEN epoch_us(ts) - 2000000 AND epoch_us(ts)
