SELECT 'regular' AS source, seq, product_name, price, customer_name, price * 0.8::DOUBLE AS actual_price
FROM regular_orders
UNION ALL
SELECT 'vip', seq, product_name, price, customer_name, (price * 0.8::DOUBLE) * 0.7::DOUBLE
FROM vip_orders
