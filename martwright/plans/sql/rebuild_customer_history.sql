-- uses: ranked_customers
WITH states AS (
    SELECT DISTINCT ON (customer_id, saved_at) * FROM ranked_customers WHERE saved_at IS NOT NULL ORDER BY standing
), openings AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY saved_at)
)
SELECT
    customer_id, (row_number() OVER successive)::INT AS version, customer_name, email, city, state,
    saved_at::VARCHAR AS effective_start,
    ifnull(lead(saved_at) OVER successive, '9999-12-31')::VARCHAR AS effective_end,
    lead(saved_at) OVER successive IS NULL AS is_current
FROM openings
WINDOW successive AS (PARTITION BY customer_id ORDER BY saved_at)
