-- uses: orders_after_run
SELECT order_id, change_type, customer_id, order_date, order_status, total_amount, row_hash
FROM (
    SELECT *, CASE
        WHEN count(*) OVER same_order = 1 THEN 'insert'
        WHEN run_no = 1 THEN 'update_before'
        ELSE 'update_after'
    END AS change_type
    FROM orders_after_run
    WINDOW same_order AS (PARTITION BY order_id)
    QUALIFY max(written_by) OVER same_order = 2
)
