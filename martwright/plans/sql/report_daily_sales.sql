-- uses: final_sales
SELECT order_date AS data, sum(revenue_net)::DECIMAL(28, 2) AS receita_liquida, sum(quantity)::DECIMAL(28, 2) AS itens
FROM final_sales
GROUP BY ALL
