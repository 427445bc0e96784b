-- uses: current_customers_after_run
SELECT * EXCLUDE (run_no) FROM current_customers_after_run WHERE run_no = 2
