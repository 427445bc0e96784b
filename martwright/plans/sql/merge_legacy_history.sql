-- uses: inherited_versions, customer_winners
WITH incoming AS (
    FROM customer_winners WHERE opened_by = 2
), old_versions AS (
    SELECT
        customer_sk, customer_sk AS legacy_sk, v.customer_id, v.customer_name, v.email, v.city, v.state,
        strftime(effective_start, '%Y-%m-%d %H:%M:%S') AS effective_start,
        strftime(ifnull(starts, effective_end), '%Y-%m-%d %H:%M:%S') AS effective_end,
        is_current AND starts IS NULL AS is_current, filled_hash AS row_hash
    FROM inherited_versions AS v
    LEFT JOIN incoming AS i ON i.customer_id = if(v.is_current, v.customer_id, NULL) AND i.row_hash <> filled_hash
)
FROM old_versions
UNION ALL
SELECT
    (SELECT greatest(max(customer_sk), 0) FROM old_versions) + row_number() OVER (ORDER BY customer_id), NULL,
    customer_id, customer_name, email, city, state, starts::VARCHAR, '9999-12-31 00:00:00', true, row_hash
FROM incoming
WHERE customer_id NOT IN (SELECT customer_id FROM old_versions WHERE is_current)
