-- uses: inherited_versions
WITH counted AS (
    SELECT DISTINCT ON (moment, customer_id) moment, customer_id, upper(trim(state, ' ')) AS state
    FROM generate_series(TIMESTAMP '2019-07-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) AS snapshots(moment)
    JOIN inherited_versions ON effective_start <= moment AND moment < effective_end
    ORDER BY customer_sk DESC
)
SELECT c.moment::DATE AS snapshot_date, c.state, count(*) AS customers, count(*) - count(earlier.moment) AS entered
FROM counted AS c
LEFT JOIN counted AS earlier
    ON earlier.customer_id = c.customer_id AND earlier.moment = c.moment - INTERVAL 1 MONTH
   AND earlier.state IS NOT DISTINCT FROM c.state
GROUP BY ALL
