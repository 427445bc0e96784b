-- uses: final_sales
SELECT * EXCLUDE (run_no, as_of, table_name, written_by, order_date, exact_gross, state, is_current) FROM final_sales
