SELECT seq, customer_name, price, (sum(price) OVER (PARTITION BY customer_name ORDER BY seq))::BIGINT AS total
FROM regular_orders
WHERE customer_name IS NOT NULL
