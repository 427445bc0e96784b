-- uses: sales_detail
SELECT
    (3 - bit_count(grouping(ano, trimestre, mes)))::INT AS time_level,
    (2 - bit_count(grouping(category, subcategory)))::INT AS product_level,
    ano, trimestre, mes, category, subcategory,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
    sum(quantity)::DECIMAL(28, 2) AS units, sum(revenue_net)::DECIMAL(28, 2) AS revenue_net
FROM (
    SELECT *, year(order_date)::INT AS ano, quarter(order_date)::INT AS trimestre, month(order_date)::INT AS mes
    FROM sales_detail
)
GROUP BY ROLLUP (ano, trimestre, mes), ROLLUP (category, subcategory)
HAVING line_count > 0
