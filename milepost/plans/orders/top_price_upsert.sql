WITH paid_orders AS (
    SELECT 'regular' AS source, *, price::BIGINT * 80 AS paid FROM regular_orders WHERE price IS NOT NULL
    UNION ALL
    SELECT 'vip', *, price::BIGINT * 56 FROM vip_orders WHERE price IS NOT NULL
)
SELECT product_name, source, seq, price, paid AS paid_cents, customer_name
FROM paid_orders
WHERE product_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY paid DESC, source, seq) = 1
