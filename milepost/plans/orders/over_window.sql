SELECT seq, product_name, ts, count(*) OVER past_hour AS hour_orders,
       (sum(price) OVER past_hour)::BIGINT AS hour_total, max(price) OVER past_hour AS hour_max
FROM regular_orders
WHERE product_name IS NOT NULL AND ts IS NOT NULL
WINDOW past_hour AS (PARTITION BY product_name ORDER BY ts RANGE INTERVAL 1 HOUR PRECEDING)
