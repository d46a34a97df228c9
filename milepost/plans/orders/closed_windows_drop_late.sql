WITH timed AS (
    SELECT *, date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end
    FROM regular_orders
    WHERE ts IS NOT NULL AND product_name IS NOT NULL
), watermarks AS (
    SELECT batch_no, after_it, lag(after_it) OVER (ORDER BY batch_no) AS before_it
    FROM (
        SELECT batch_no, max(max(ts)) OVER (ORDER BY batch_no) - INTERVAL 10 MINUTE AS after_it
        FROM timed
        GROUP BY batch_no
    )
)
SELECT window_start, product_name, count(*) AS orders, coalesce(sum(price), 0)::BIGINT AS total_price
FROM timed JOIN watermarks USING (batch_no)
WHERE (before_it IS NULL OR window_end > before_it) AND window_end <= (SELECT max(after_it) FROM watermarks)
GROUP BY window_start, product_name
