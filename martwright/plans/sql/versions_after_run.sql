-- The customer history as each run leaves it, with the hashes that the two gold dimensions give each version.
-- uses: load_runs, customer_winners
WITH openings AS (
    FROM customer_winners
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY opened_by)
), chained AS (
    SELECT
        run_no, customer_id, customer_name, email, city, state, row_hash,
        row_number() OVER (PARTITION BY run_no ORDER BY opened_by, customer_id) AS customer_sk,
        (row_number() OVER successive)::INT AS version,
        starts::VARCHAR AS effective_start,
        ifnull(lead(starts) OVER successive, '9999-12-31')::VARCHAR AS effective_end,
        lead(starts) OVER successive IS NULL AS is_current
    FROM load_runs JOIN openings ON opened_by <= run_no
    WINDOW successive AS (PARTITION BY run_no, customer_id ORDER BY opened_by)
)
SELECT
    *,
    concat(customer_name, '||', email, '||', trim(city, ' '), '||', state, '||', effective_start, '||', effective_end)
        AS published_text,
    sha256(published_text) AS current_hash,
    sha256(concat(published_text, '||', is_current)) AS version_hash
FROM chained
