-- uses: customer_rows
WITH arrivals AS (
    SELECT DISTINCT ON (customer_id, arrival) *, ifnull(saved_at, date_trunc('second', arrival)) AS starts
    FROM customer_rows
    ORDER BY starts DESC, customer_name DESC, email DESC, city DESC, state DESC
), timely AS (
    FROM arrivals AS a
    WHERE NOT EXISTS (FROM arrivals WHERE customer_id = a.customer_id AND arrival < a.arrival AND starts >= a.starts)
), openings AS (
    FROM timely QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY arrival)
)
SELECT
    customer_id, (row_number() OVER successive)::INT AS version, customer_name, email, city, state,
    starts::VARCHAR AS effective_start, ifnull(lead(starts) OVER successive, '9999-12-31')::VARCHAR AS effective_end,
    lead(starts) OVER successive IS NULL AS is_current
FROM openings
WINDOW successive AS (PARTITION BY customer_id ORDER BY arrival)
