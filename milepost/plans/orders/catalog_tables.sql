WITH seen AS (
    SELECT unnest(['permanent', 'restored']) AS phase, * FROM regular_orders
    UNION ALL
    SELECT 'hidden', * FROM vip_orders
)
SELECT phase, product_name, count(*) AS orders, count(price) AS priced
FROM seen
WHERE product_name IS NOT NULL
GROUP BY phase, product_name
