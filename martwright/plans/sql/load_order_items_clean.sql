-- uses: lines_after_run
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, updated_at, row_hash
FROM lines_after_run
WHERE run_no = 2
