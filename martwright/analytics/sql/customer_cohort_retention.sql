-- uses: latest_orders
WITH cohorts AS (
    SELECT
        customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM latest_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, cohort_size,
    active_customers / cohort_size AS retention
FROM latest_orders JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
