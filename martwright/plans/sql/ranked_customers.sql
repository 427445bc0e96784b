-- Of any forms of one customer, that with the lowest `standing` wins.
-- uses: customer_rows
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY saved_at DESC, customer_name DESC, email DESC, city DESC, state DESC
) AS standing
FROM customer_rows
