-- uses: facts_after_run
SELECT * EXCLUDE (run_no, as_of, table_name, written_by, order_date, exact_gross, state, is_current)
FROM facts_after_run
WHERE run_no = 2 AND table_name = 'fact_vendas_current'
