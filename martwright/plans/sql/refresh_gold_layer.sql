-- uses: table_totals_after_run
SELECT * EXCLUDE (layer, checksum) FROM table_totals_after_run WHERE layer = 'gold'
