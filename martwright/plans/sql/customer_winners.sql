-- The form that each run takes for each customer, and when a version opened by it would start.
-- uses: load_runs, ranked_customers
SELECT DISTINCT ON (run_no, customer_id) run_no AS opened_by, ranked_customers.*, ifnull(saved_at, as_of) AS starts
FROM load_runs JOIN ranked_customers ON arrival <= as_of AND ifnull(saved_at, as_of) >= as_of::DATE - 90
ORDER BY standing
