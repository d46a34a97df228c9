SELECT ts::DATE AS order_day, product_name, count(*) AS orders, count(customer_name) AS named_orders,
       sum(price)::BIGINT AS total_price
FROM regular_orders
WHERE ts IS NOT NULL AND product_name IS NOT NULL AND price >= 100
GROUP BY order_day, product_name
