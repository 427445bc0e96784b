-- uses: sales_detail, product_rows
WITH costed AS (
    SELECT
        order_id, product_id, order_date, quantity::DECIMAL(19, 2) AS units, revenue_net,
        last(cost_price ORDER BY last_update, cost_price) FILTER (last_update::DATE <= order_date) AS cost_then,
        last(cost_price ORDER BY last_update, cost_price) AS cost_now
    FROM sales_detail
    LEFT JOIN (FROM product_rows WHERE last_update IS NOT NULL AND cost_price IS NOT NULL) USING (product_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (units, revenue_net),
    try_cast(round(revenue_net - units * cost_then, 2) AS DECIMAL(18, 2)) AS margin_then,
    try_cast(round(revenue_net - units * cost_now, 2) AS DECIMAL(18, 2)) AS margin_now
FROM costed
