-- What the flushes of processing_time_timers add up to.
SELECT product_name, count(*) AS orders, coalesce(sum(price), 0)::BIGINT AS total_price
FROM vip_orders
WHERE product_name IS NOT NULL
GROUP BY product_name
