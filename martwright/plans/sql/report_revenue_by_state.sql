-- uses: final_sales, load_dim_customer
SELECT order_date AS data, c.state, sum(revenue_net)::DECIMAL(28, 2) AS receita_liquida
FROM final_sales JOIN load_dim_customer AS c ON customer_sk = fk_customer_sk
GROUP BY ALL
