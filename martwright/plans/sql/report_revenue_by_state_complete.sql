-- uses: final_sales
SELECT
    order_date AS data, state, sum(revenue_net)::DECIMAL(28, 2) AS receita_liquida,
    ifnull(sum(revenue_net) FILTER (NOT is_current), 0)::DECIMAL(28, 2) AS superseded_revenue
FROM final_sales
GROUP BY ALL
