-- uses: latest_lines
SELECT *, discount_total::DOUBLE / nullif(revenue_gross, 0)::DOUBLE AS discount_rate
FROM (
    SELECT
        promotion_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        ifnull(sum(revenue_gross), 0)::DECIMAL(28, 2) AS revenue_gross,
        ifnull(sum(discount_amount), 0)::DECIMAL(28, 2) AS discount_total
    FROM latest_lines
    GROUP BY promotion_id
)
