-- The clean order lines as each run leaves them.
-- uses: load_runs, ranked_lines
WITH winners AS (
    SELECT DISTINCT ON (run_no, order_id, product_id) run_no AS written_by, ranked_lines.*
    FROM load_runs JOIN ranked_lines ON arrival <= as_of AND updated_at >= as_of::DATE - 60
    ORDER BY standing
), writes AS (
    FROM winners
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY order_id, product_id ORDER BY written_by)
)
SELECT DISTINCT ON (run_no, order_id, product_id) *
FROM load_runs JOIN writes ON written_by <= run_no
ORDER BY written_by DESC
