-- uses: sales_detail
SELECT
    *,
    (row_number() OVER (PARTITION BY month_start, category ORDER BY revenue_net DESC, product_id))::INT AS place,
    revenue_net::DOUBLE / nullif(sum(revenue_net) OVER (PARTITION BY month_start, category), 0)::DOUBLE AS revenue_share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, category, product_id,
           sum(revenue_net)::DECIMAL(28, 2) AS revenue_net
    FROM sales_detail AS s
    WHERE s.revenue_net IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
