WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM bronze_customers
    WHERE customer_id IS NOT NULL AND contains(email, '@')
), reached AS (
    SELECT customer_id, customer_id AS other FROM bronze_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached JOIN addresses AS here ON here.customer_id = other JOIN addresses AS there USING (address)
)
SELECT customer_id, min(other) AS master_id, count(DISTINCT other) AS group_size FROM reached GROUP BY customer_id
