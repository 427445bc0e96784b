-- uses: orders_after_run
SELECT order_id, customer_id, order_date, order_status, total_amount, row_hash FROM orders_after_run WHERE run_no = 2
