-- Each fate is the difference between the rows left after two successive steps.
-- uses: line_rows, lines_after_run, orders_after_run, facts_after_run
WITH arrived AS (FROM line_rows WHERE arrival <= '2024-02-15 12:00:00'),
keyed AS (FROM arrived WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
ordered AS (FROM lines_after_run SEMI JOIN orders_after_run USING (run_no, order_id) WHERE run_no = 1),
remaining(step, fate, rows_before) AS (
    VALUES
        (1, 'not_arrived', (SELECT count(*) FROM line_rows)),
        (2, 'null_key', (SELECT count(*) FROM arrived)),
        (3, 'undated', (SELECT count(*) FROM keyed)),
        (4, 'too_old', (SELECT count(updated_at) FROM keyed)),
        (5, 'superseded', (SELECT count(*) FROM keyed WHERE updated_at >= '2023-12-17')),
        (6, 'no_order', (SELECT count(*) FROM lines_after_run WHERE run_no = 1)),
        (7, 'no_line_id', (SELECT count(*) FROM ordered)),
        (8, 'id_clash', (SELECT count(order_item_id) FROM ordered)),
        (9, 'loaded', (SELECT count(*) FROM facts_after_run WHERE run_no = 1 AND table_name = 'fact_vendas'))
)
SELECT fate, rows_before - lead(rows_before, 1, 0) OVER (ORDER BY step) AS row_count FROM remaining
