-- uses: resolve_customer_identities, customer_rows, sales_detail
WITH forms AS (
    SELECT *, row_number() OVER (
        ORDER BY saved_at DESC, arrival DESC, customer_name DESC, email DESC, city DESC, state DESC
    ) AS standing
    FROM (
        SELECT
            master_id, group_size, saved_at, arrival, trim(customer_name, ' ') AS customer_name,
            trim(email, ' ') AS email, trim(city, ' ') AS city, state
        FROM customer_rows JOIN resolve_customer_identities USING (customer_id)
    )
), people AS (
    SELECT
        master_id, group_size,
        first(customer_name ORDER BY standing) FILTER (customer_name <> '') AS customer_name,
        first(email ORDER BY standing) FILTER (contains(email, '@')) AS email,
        first(city ORDER BY standing) FILTER (city <> '') AS city,
        first(state ORDER BY standing) FILTER (city <> '') AS state
    FROM forms
    GROUP BY master_id, group_size
), bought AS (
    SELECT master_id, count(DISTINCT order_id) AS orders, max(order_date) AS last_order_date, sum(revenue_net) AS net
    FROM sales_detail JOIN resolve_customer_identities USING (customer_id)
    GROUP BY master_id
)
SELECT people.*, ifnull(orders, 0) AS order_count, last_order_date, ifnull(net, 0)::DECIMAL(28, 2) AS revenue_net
FROM people LEFT JOIN bought USING (master_id)
