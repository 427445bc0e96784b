SELECT
    *,
    (SELECT greatest(max(customer_sk), 0) FROM legacy_customer_scd) + row_number() OVER (ORDER BY batch_no, customer_id)
        AS customer_sk
FROM (
    SELECT customer_id, if(min(ingested_at) <= TIMESTAMPTZ '2024-02-15 12:00:00+00', 1, 2) AS batch_no
    FROM bronze_customers ANTI JOIN legacy_customer_scd USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
