-- A sound warehouse has no errors, so only the notices depend on the feeds.
-- uses: facts_after_run
WITH facts AS (
    SELECT unnest(['fact_vendas', 'fact_vendas_current']) AS table_name
), rules AS (
    SELECT unnest(['dim_tempo', 'dim_produto', 'dim_cliente', 'dim_cliente_scd']) AS table_name, 'key is unique' AS rule
    UNION ALL SELECT 'dim_cliente_scd', 'one current version'
    UNION ALL SELECT 'dim_produto', unnest(['product_sk is unique', 'product_sk is present'])
    UNION ALL SELECT 'dim_cliente', unnest(['customer_sk is unique', 'customer_sk is present'])
    UNION ALL
    SELECT *, unnest(['key is unique', 'fk_tempo_sk resolves', 'fk_customer_sk resolves', 'fk_product_sk resolves'])
    FROM facts
)
SELECT *, 'error' AS severity, 0::BIGINT AS failing_rows FROM rules
UNION ALL
SELECT
    table_name, unnest(['fk_customer_sk is known', 'fk_product_sk is known']), 'notice',
    unnest([count(*) FILTER (fk_customer_sk = 0), count(run_no) - count(fk_product_sk)])
FROM facts LEFT JOIN (FROM facts_after_run WHERE run_no = 2) USING (table_name)
GROUP BY table_name
