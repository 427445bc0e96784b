-- uses: sales_detail
SELECT
    order_date AS data, count(*) AS line_count, sum(revenue_net)::DECIMAL(28, 2) AS receita_liquida,
    sum(quantity)::DECIMAL(28, 2) AS itens
FROM sales_detail
GROUP BY ALL
