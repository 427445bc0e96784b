-- uses: facts_after_run
SELECT
    f.fk_tempo_sk,
    count(*) FILTER (f.run_no = 1) AS rows_before,
    count(*) FILTER (f.run_no = 2) AS rows_after,
    count(*) FILTER (other.run_no IS NULL) AS added,
    count(*) FILTER (f.run_no = 2 AND other.fk_tempo_sk <> f.fk_tempo_sk) AS moved_in,
    count(*) FILTER (f.run_no = 1 AND other.fk_tempo_sk <> f.fk_tempo_sk) AS moved_out,
    count(*) FILTER (f.run_no = 2 AND other.fk_tempo_sk = f.fk_tempo_sk AND other.row_hash <> f.row_hash) AS changed,
    added + moved_in + moved_out + changed > 0 AS rewritten,
    ifnull(sum(f.revenue_net) FILTER (f.run_no = 1), 0)::DECIMAL(28, 2) AS revenue_before,
    ifnull(sum(f.revenue_net) FILTER (f.run_no = 2), 0)::DECIMAL(28, 2) AS revenue_after
FROM facts_after_run AS f
LEFT JOIN facts_after_run AS other
    ON other.table_name = f.table_name AND other.order_item_id = f.order_item_id AND other.run_no = 3 - f.run_no
WHERE f.table_name = 'fact_vendas'
GROUP BY f.fk_tempo_sk
