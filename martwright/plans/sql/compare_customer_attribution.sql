-- uses: final_sales, facts_after_run
SELECT
    dated.state AS state_then, latest.state AS state_current, count(*) AS fact_rows,
    count(*) FILTER (dated.fk_customer_sk <> latest.fk_customer_sk) AS rekeyed_rows,
    sum(dated.revenue_net)::DECIMAL(28, 2) AS revenue_net
FROM final_sales AS dated JOIN facts_after_run AS latest USING (run_no, order_item_id)
WHERE latest.table_name = 'fact_vendas_current'
GROUP BY ALL
