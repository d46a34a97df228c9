SELECT product_name, date_trunc('hour', ts) AS window_start, count(*) AS orders,
       sum(price)::BIGINT AS total_price, avg(price) AS mean_price
FROM vip_orders
WHERE ts IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
GROUP BY product_name, window_start
