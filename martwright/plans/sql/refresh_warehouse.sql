-- uses: table_totals_after_run
SELECT table_name, row_count, checksum FROM table_totals_after_run WHERE run_no = 2
