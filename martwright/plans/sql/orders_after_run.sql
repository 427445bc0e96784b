-- The clean orders as each run leaves them. A row `written_by` a run stays until a later one brings another hash.
-- uses: load_runs, ranked_orders
WITH winners AS (
    SELECT DISTINCT ON (run_no, order_id) run_no AS written_by, ranked_orders.*
    FROM load_runs JOIN ranked_orders ON arrival <= as_of AND order_date >= as_of::DATE - 60
    ORDER BY standing
), writes AS (
    FROM winners QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY order_id ORDER BY written_by)
)
SELECT DISTINCT ON (run_no, order_id) *
FROM load_runs JOIN writes ON written_by <= run_no
ORDER BY written_by DESC
