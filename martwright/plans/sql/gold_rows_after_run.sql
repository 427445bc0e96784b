-- The key and content of each gold row after each run, and what it adds to its table's checksum.
-- uses: days_after_run, products_after_run, current_customers_after_run, versions_after_run, facts_after_run
SELECT *, ('0x' || content[:8])::BIGINT AS term
FROM (
    SELECT 'dim_produto' AS table_name, run_no, [product_id] AS row_key, row_hash AS content FROM products_after_run
    UNION ALL SELECT 'dim_cliente', run_no, [nk_customer_id], row_hash FROM current_customers_after_run
    UNION ALL SELECT 'dim_cliente_scd', run_no, [customer_sk::VARCHAR], version_hash FROM versions_after_run
)
UNION ALL SELECT 'dim_tempo', run_no, [data::VARCHAR], '', tempo_sk FROM days_after_run
UNION ALL SELECT table_name, run_no, [order_item_id], row_hash, revenue_net FROM facts_after_run
