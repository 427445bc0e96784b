-- uses: sales_detail
SELECT
    date_trunc('month', order_date)::DATE AS month_start, category,
    ifnull(sum(revenue_net), 0)::DECIMAL(28, 2) AS booked,
    ifnull(sum(revenue_net) FILTER (order_status = 'CANCELLED'), 0)::DECIMAL(28, 2) AS cancelled,
    ifnull(sum(revenue_net) FILTER (order_status = 'RETURNED'), 0)::DECIMAL(28, 2) AS returned,
    (booked - cancelled - returned)::DECIMAL(28, 2) AS kept,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (order_status IN ('CANCELLED', 'RETURNED')) AS lost_orders
FROM sales_detail
GROUP BY month_start, category
