-- uses: ranked_orders
SELECT
    order_id, count(*) AS tied_rows, count(DISTINCT (order_status, total_amount)) AS variants,
    ifnull(string_agg(DISTINCT order_status, ',' ORDER BY order_status), '') AS statuses,
    min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM (FROM ranked_orders QUALIFY rank() OVER (PARTITION BY order_id ORDER BY order_time DESC, customer_id DESC) = 1)
GROUP BY order_id
HAVING variants > 1
