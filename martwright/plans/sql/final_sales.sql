-- The dated sales fact after the last run.
-- uses: facts_after_run
SELECT * FROM facts_after_run WHERE run_no = 2 AND table_name = 'fact_vendas'
