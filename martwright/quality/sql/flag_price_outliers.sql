-- uses: latest_lines
WITH usual AS (
    SELECT
        product_id, count(*) AS product_lines,
        list(unit_price ORDER BY unit_price)[(product_lines + 1) // 2] AS median_price
    FROM latest_lines
    WHERE unit_price IS NOT NULL
    GROUP BY product_id
)
SELECT order_id, product_id, unit_price, median_price, product_lines
FROM latest_lines JOIN usual USING (product_id)
WHERE unit_price > median_price::DECIMAL(28, 2) * 10 OR unit_price::DECIMAL(28, 2) * 10 < median_price
