-- uses: latest_orders, latest_lines
SELECT
    ifnull(o.order_id, l.order_id) AS order_id, total_amount, count(l.order_id) AS line_count,
    sum(revenue_net)::DECIMAL(28, 2) AS lines_net, (total_amount - lines_net)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN o.order_id IS NULL THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN total_amount IS NULL OR bool_or(revenue_net IS NULL) THEN 'unknown'
        WHEN difference = 0 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM latest_orders AS o FULL JOIN latest_lines AS l ON l.order_id = o.order_id
GROUP BY o.order_id, l.order_id, total_amount
