-- What approx_hourly_customers estimates.
SELECT date_trunc('hour', ts) AS window_start, count(*) AS orders, count(DISTINCT customer_name) AS customers
FROM (SELECT * FROM regular_orders UNION ALL SELECT * FROM vip_orders)
WHERE ts IS NOT NULL AND customer_name IS NOT NULL
GROUP BY window_start
