-- uses: products_after_run
SELECT * EXCLUDE (run_no, as_of, written_by, arrival, standing, added_by_load, product_sk)
FROM products_after_run
WHERE run_no = 2
