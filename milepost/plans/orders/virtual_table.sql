WITH paid_orders AS (
    SELECT 'regular' AS source, *, price::BIGINT * 80 AS paid FROM regular_orders WHERE price IS NOT NULL
    UNION ALL
    SELECT 'vip', *, price::BIGINT * 56 FROM vip_orders WHERE price IS NOT NULL
)
SELECT customer_name, count(*) AS orders, count(*) FILTER (source = 'vip') AS vip_count,
       sum(paid)::BIGINT AS paid_cents, (100 * sum(price) - sum(paid))::BIGINT AS saved_cents
FROM paid_orders
WHERE customer_name IS NOT NULL
GROUP BY customer_name
