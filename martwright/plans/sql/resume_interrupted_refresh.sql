-- uses: final_sales
SELECT
    fk_tempo_sk, count(*) AS fact_rows, count(*) FILTER (fk_customer_sk = 0) AS unknown_rows,
    count(DISTINCT nullif(fk_customer_sk, 0)) AS customer_versions, sum(revenue_net)::DECIMAL(28, 2) AS revenue_net
FROM final_sales
GROUP BY ALL
