-- uses: ranked_customers
WITH winners AS (
    SELECT DISTINCT ON (as_of, customer_id) *, ifnull(saved_at, as_of) AS starts
    FROM generate_series(TIMESTAMP '2023-05-01 12:00:00', TIMESTAMP '2024-04-01 12:00:00', INTERVAL 1 MONTH)
        AS runs(as_of)
    JOIN ranked_customers ON arrival <= as_of AND ifnull(saved_at, as_of) >= as_of::DATE - 90
    ORDER BY standing
), openings AS (
    FROM winners QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY as_of)
)
SELECT
    row_number() OVER (ORDER BY as_of, customer_id) AS customer_sk, customer_id,
    (row_number() OVER successive)::INT AS version, customer_name, email, city, state,
    starts::VARCHAR AS effective_start, ifnull(lead(starts) OVER successive, '9999-12-31')::VARCHAR AS effective_end,
    lead(starts) OVER successive IS NULL AS is_current, row_hash, as_of::DATE AS opened_on
FROM openings
WINDOW successive AS (PARTITION BY customer_id ORDER BY as_of)
