SELECT
    (row_number() OVER (ORDER BY count(*) DESC, order_status NULLS FIRST))::INT AS place,
    order_status, count(*) AS row_count
FROM bronze_orders
GROUP BY order_status
QUALIFY place <= 10
