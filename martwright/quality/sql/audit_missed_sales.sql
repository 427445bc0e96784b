-- uses: backfill_full_history, final_sales
SELECT
    strptime(expected.fk_tempo_sk::VARCHAR, '%Y%m%d')::DATE AS order_date, count(*) AS expected_lines,
    count(*) - count(held.run_no) AS missing_lines,
    count(held.run_no) FILTER (
        held.fk_tempo_sk <> expected.fk_tempo_sk OR held.revenue_net IS DISTINCT FROM expected.revenue_net
    ) AS outdated_lines,
    ifnull(sum(expected.revenue_net) FILTER (held.run_no IS NULL), 0)::DECIMAL(28, 2) AS missing_revenue,
    expected.fk_tempo_sk < 20231217 AS before_first_window
FROM backfill_full_history AS expected LEFT JOIN final_sales AS held USING (order_item_id)
GROUP BY expected.fk_tempo_sk
