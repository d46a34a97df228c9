WITH all_orders AS (
    SELECT 'regular' AS source, * FROM regular_orders
    UNION ALL
    SELECT 'vip', * FROM vip_orders
), targeted AS (
    SELECT unnest(['product', 'customer', 'day']) AS target,
           unnest([product_name, customer_name, strftime(ts, '%Y-%m-%d')]) AS group_key, price
    FROM all_orders
)
SELECT target, group_key, count(*) AS orders, coalesce(sum(price), 0)::BIGINT AS total_price
FROM targeted
WHERE group_key IS NOT NULL
GROUP BY target, group_key
