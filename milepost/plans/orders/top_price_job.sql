WITH led AS (
    SELECT seq, product_name,
           max({'price': price, 'earliness': -seq, 'customer': customer_name})
               OVER (PARTITION BY product_name ORDER BY seq) AS top
    FROM regular_orders
    WHERE product_name IS NOT NULL AND price IS NOT NULL
)
SELECT seq, product_name, -top.earliness AS top_seq, top.price AS top_price, top.customer AS top_customer,
       regexp_replace(
           '产品名称：' || product_name || '，购买价格：' || top.price || '，倒霉蛋：' || coalesce(top.customer, 'null'),
           '[\r\n]', ' ', 'g') AS text_line
FROM led
