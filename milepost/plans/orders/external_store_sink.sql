SELECT product_name, count(*) AS orders, coalesce(sum(price), 0)::BIGINT AS total_price,
       max(price) AS top_price, max(seq) AS last_seq
FROM regular_orders
WHERE product_name IS NOT NULL
GROUP BY product_name
