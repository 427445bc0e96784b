-- The current-customer dimension as each run leaves it.
-- uses: load_runs, versions_after_run
WITH writes AS (
    SELECT
        run_no AS written_by, customer_sk, customer_id AS nk_customer_id, customer_name, email,
        trim(city, ' ') AS city, state, effective_start, effective_end, current_hash AS row_hash
    FROM versions_after_run
    WHERE is_current
    QUALIFY current_hash IS DISTINCT FROM lag(current_hash) OVER (PARTITION BY customer_id ORDER BY run_no)
    UNION ALL BY NAME
    SELECT
        0 AS written_by, 0 AS customer_sk, '_UNKNOWN_' AS nk_customer_id, 'Desconhecido' AS customer_name,
        '1900-01-01 00:00:00' AS effective_start, '9999-12-31 00:00:00' AS effective_end,
        sha256('_UNKNOWN_') AS row_hash
)
SELECT DISTINCT ON (run_no, nk_customer_id) run_no, writes.* EXCLUDE (written_by)
FROM load_runs JOIN writes ON written_by <= run_no
ORDER BY written_by DESC
