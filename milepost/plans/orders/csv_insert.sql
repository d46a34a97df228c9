WITH all_orders AS (
    SELECT 'regular' AS source, * FROM regular_orders
    UNION ALL
    SELECT 'vip', * FROM vip_orders
)
SELECT source, seq, ts, product_name, price, customer_name FROM all_orders
