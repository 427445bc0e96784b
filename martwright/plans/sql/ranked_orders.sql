-- The dated orders; of any rows of one order, that with the lowest `standing` wins.
-- uses: order_rows
SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY order_time DESC, customer_id DESC, order_status DESC, total_amount DESC
) AS standing
FROM order_rows
WHERE order_time IS NOT NULL
