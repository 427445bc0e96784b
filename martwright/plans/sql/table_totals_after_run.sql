-- What each run did to each table. Run 3 repeats run 2.
-- uses: silver_rows_after_run, gold_rows_after_run
WITH names AS (
    SELECT 'silver' AS layer,
           unnest(['orders_clean', 'order_items_clean', 'products_clean', 'dim_customer_scd']) AS table_name
    UNION ALL
    SELECT 'gold',
           unnest(['dim_tempo', 'dim_produto', 'dim_cliente', 'dim_cliente_scd', 'fact_vendas', 'fact_vendas_current'])
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, row_key ORDER BY run_no) AS earlier
    FROM (FROM silver_rows_after_run UNION ALL FROM gold_rows_after_run)
)
SELECT
    layer, runs.run_no, names.table_name,
    count(content) FILTER (runs.run_no < 3 AND earlier IS NULL) AS inserted,
    count(content) FILTER (runs.run_no < 3 AND earlier <> content) AS updated,
    count(content) AS row_count,
    ifnull(sum(term), 0)::DECIMAL(28, 2) AS checksum
FROM (SELECT unnest([1, 2, 3]) AS run_no, table_name FROM names) AS runs
JOIN names USING (table_name)
LEFT JOIN compared ON compared.table_name = names.table_name AND compared.run_no = least(runs.run_no, 2)
GROUP BY layer, runs.run_no, names.table_name
