-- The days of the calendar as each run leaves it.
-- uses: load_runs, orders_after_run
WITH spans AS (
    SELECT
        run_no AS written_by,
        ifnull(min(order_date), '2019-01-01') AS first_day,
        ifnull(max(order_date), '2030-12-31') AS last_day
    FROM load_runs LEFT JOIN orders_after_run USING (run_no)
    GROUP BY run_no
), days AS (
    SELECT written_by, first_day + unnest(range(last_day - first_day + 1))::INT AS data FROM spans
)
SELECT DISTINCT run_no, data, strftime(data, '%Y%m%d')::INT AS tempo_sk
FROM load_runs JOIN days ON written_by <= run_no
