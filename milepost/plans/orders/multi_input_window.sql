WITH all_orders AS (
    SELECT 'regular' AS source, * FROM regular_orders
    UNION ALL
    SELECT 'vip', * FROM vip_orders
), timed AS (
    SELECT *, date_trunc('hour', ts) AS window_start FROM all_orders WHERE ts IS NOT NULL
), progress AS (
    SELECT batch_no,
           max(max(ts) FILTER (source = 'regular')) OVER (ORDER BY batch_no) AS newest_regular,
           max(max(ts) FILTER (source = 'vip')) OVER (ORDER BY batch_no) AS newest_vip
    FROM timed
    GROUP BY batch_no
), closings AS (
    SELECT window_start, min(batch_no) AS closed_by
    FROM (SELECT DISTINCT window_start FROM timed)
    JOIN progress ON newest_regular >= window_start + INTERVAL 70 MINUTE
                 AND newest_vip >= window_start + INTERVAL 70 MINUTE
    GROUP BY window_start
)
SELECT window_start, closed_by,
       count(*) FILTER (source = 'regular') AS regular_count, count(*) FILTER (source = 'vip') AS vip_count,
       coalesce(sum(price), 0)::BIGINT AS total_price
FROM timed JOIN closings USING (window_start)
WHERE batch_no <= closed_by
GROUP BY window_start, closed_by
