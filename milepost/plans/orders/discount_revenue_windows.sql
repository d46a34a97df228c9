WITH paid_orders AS (
    SELECT 'regular' AS source, *, price::BIGINT * 80 AS paid FROM regular_orders WHERE price IS NOT NULL
    UNION ALL
    SELECT 'vip', *, price::BIGINT * 56 FROM vip_orders WHERE price IS NOT NULL
)
SELECT date_trunc('hour', ts) AS window_start, product_name,
       count(*) FILTER (source = 'regular') AS regular_count, count(*) FILTER (source = 'vip') AS vip_count,
       sum(paid)::BIGINT AS paid_cents, (100 * sum(price) - sum(paid))::BIGINT AS discount_cents
FROM paid_orders
WHERE ts IS NOT NULL AND product_name IS NOT NULL
GROUP BY window_start, product_name
