-- uses: customer_rows, load_customer_history, final_sales, load_orders_clean
WITH late AS (
    SELECT DISTINCT ON (customer_id, saved_at)
        customer_id, customer_name, email, city, state, row_hash, saved_at::VARCHAR AS effective_start
    FROM customer_rows
    WHERE arrival > '2024-02-15 12:00:00' AND arrival <= '2024-04-01 12:00:00' AND saved_at < '2024-02-15 12:00:00'
    ORDER BY customer_name DESC, email DESC, city DESC, state DESC
), kept AS (
    FROM (
        FROM load_customer_history
        UNION ALL BY NAME
        FROM late ANTI JOIN load_customer_history USING (customer_id, effective_start)
    )
    QUALIFY version IS NOT NULL
         OR row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY effective_start, version)
), restated AS (
    SELECT
        coalesce(
            customer_sk,
            count(version) OVER () + row_number() OVER (PARTITION BY version ORDER BY customer_id, effective_start)
        ) AS customer_sk,
        customer_id, (row_number() OVER successive)::INT AS place, version AS old_version,
        customer_name, email, city, state, effective_start,
        ifnull(lead(effective_start) OVER successive, '9999-12-31 00:00:00') AS effective_end,
        lead(effective_start) OVER successive IS NULL AS is_current
    FROM kept
    WINDOW successive AS (PARTITION BY customer_id ORDER BY effective_start, version)
), sales AS (
    SELECT fk_customer_sk AS old_key, if(o.customer_id IN (SELECT customer_id FROM late), (
        SELECT ifnull(arg_max(customer_sk, place), 0) FROM restated AS r
        WHERE r.customer_id = o.customer_id AND r.effective_start::DATE <= s.order_date
    ), fk_customer_sk) AS new_key
    FROM final_sales AS s LEFT JOIN load_orders_clean AS o USING (order_id)
)
SELECT restated.*, count(new_key) AS fact_rows, count(*) FILTER (new_key <> old_key) AS rekeyed_rows
FROM restated LEFT JOIN sales ON new_key = customer_sk
GROUP BY ALL
