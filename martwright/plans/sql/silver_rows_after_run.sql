-- The key and content of each silver row after each run, and what it adds to its table's checksum.
-- uses: orders_after_run, lines_after_run, products_after_run, versions_after_run
SELECT *, ('0x' || content[:8])::BIGINT AS term
FROM (
    SELECT 'orders_clean' AS table_name, run_no, [order_id] AS row_key, row_hash AS content FROM orders_after_run
    UNION ALL SELECT 'order_items_clean', run_no, [order_id, product_id], row_hash FROM lines_after_run
    UNION ALL SELECT 'products_clean', run_no, [product_id], row_hash FROM products_after_run
    UNION ALL SELECT 'dim_customer_scd', run_no, [customer_sk::VARCHAR], row_hash || is_current FROM versions_after_run
)
