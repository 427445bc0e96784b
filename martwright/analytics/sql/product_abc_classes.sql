-- uses: sales_detail, latest_products
WITH ranked AS (
    SELECT
        product_id, net::DECIMAL(28, 2) AS revenue_net, row_number() OVER best_first AS place,
        (sum(net) OVER best_first)::DECIMAL(28, 2) AS cumulative_revenue, sum(net) OVER () AS total
    FROM (SELECT product_id, sum(revenue_net) AS net FROM sales_detail GROUP BY ALL HAVING net > 0)
    WINDOW best_first AS (ORDER BY net DESC, product_id)
)
SELECT
    ranked.* EXCLUDE (total),
    CASE
        WHEN (cumulative_revenue - revenue_net) * 100 < total * 80 THEN 'A'
        WHEN (cumulative_revenue - revenue_net) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class,
    CASE
        WHEN trim(is_active, ' ') IN ('TRUE', '1', 'YES') THEN true
        WHEN trim(is_active, ' ') IN ('FALSE', '0', 'NO') THEN false
    END AS active
FROM ranked LEFT JOIN latest_products USING (product_id)
