-- uses: rebuild_customer_history
SELECT
    date_trunc('month', effective_start::DATE)::DATE AS month_start, from_state, state AS to_state,
    count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY version) AS from_state
    FROM rebuild_customer_history
    WHERE state <> ''
)
WHERE from_state <> state
GROUP BY ALL
