WITH matched AS (
    SELECT lon, lat, speed
    FROM car_positions f JOIN car_readings r
      ON r.car_id = f.car_id AND r.ts_ms::HUGEINT * 1000 BETWEEN epoch_us(ts) - 2000000 AND epoch_us(ts)
    WHERE speed BETWEEN 0 AND 100 AND lon::DOUBLE BETWEEN -74.05 AND -73.7 AND lat::DOUBLE BETWEEN 40.5 AND 41
    QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY r.ts_ms DESC, r.seq DESC) = 1
)
SELECT floor((lon::DOUBLE + 74.05) / 0.0014)::INT + 250 * floor((41 - lat::DOUBLE) / 0.00125)::INT AS cell_id,
       count(*) AS fixes, avg(speed) AS mean_speed, max(speed) AS top_speed
FROM matched
GROUP BY cell_id
