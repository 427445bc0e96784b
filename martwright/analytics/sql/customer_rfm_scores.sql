-- uses: latest_orders
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id, (DATE '2024-04-01' - max(order_date))::INT AS recency_days, count(*) AS order_count,
        ifnull(sum(total_amount), 0)::DECIMAL(28, 2) AS spend
    FROM latest_orders
    WHERE customer_id IS NOT NULL AND order_date <= '2024-04-01'
    GROUP BY customer_id
)
