-- The clean products as each run leaves them, with the surrogate key that the dimension gives each.
-- uses: load_runs, ranked_products
WITH winners AS (
    SELECT DISTINCT ON (run_no, product_id) run_no AS written_by, ranked_products.*
    FROM load_runs JOIN ranked_products ON arrival <= as_of
    ORDER BY standing
), writes AS (
    SELECT *, min(written_by) OVER (PARTITION BY product_id) AS added_by_load
    FROM winners QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY product_id ORDER BY written_by)
)
SELECT DISTINCT ON (run_no, product_id) *, dense_rank() OVER (ORDER BY added_by_load, product_id) AS product_sk
FROM load_runs JOIN writes ON written_by <= run_no
ORDER BY written_by DESC
