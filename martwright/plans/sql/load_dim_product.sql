-- uses: products_after_run
SELECT
    * EXCLUDE (run_no, as_of, written_by, arrival, standing) RENAME (product_id AS nk_product_id),
    if(added_by_load = 1, product_sk, NULL) AS first_load_sk
FROM products_after_run
WHERE run_no = 2
