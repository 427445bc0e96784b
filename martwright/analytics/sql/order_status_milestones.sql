-- uses: order_rows
SELECT
    order_id,
    min(arrival) FILTER (order_status = 'PROCESSING') AS processing_at,
    min(arrival) FILTER (order_status = 'SHIPPED') AS shipped_at,
    min(arrival) FILTER (order_status = 'DELIVERED') AS delivered_at,
    min(arrival) FILTER (order_status = 'CANCELLED') AS cancelled_at,
    min(arrival) FILTER (order_status = 'RETURNED') AS returned_at,
    first(order_status ORDER BY arrival DESC, order_status DESC) AS last_status,
    (least(shipped_at, delivered_at) < processing_at OR delivered_at < shipped_at) IS TRUE AS out_of_order
FROM order_rows
GROUP BY order_id
