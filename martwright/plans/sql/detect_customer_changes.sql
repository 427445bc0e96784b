-- uses: customer_winners
WITH standing AS (
    SELECT DISTINCT ON (customer_id) * FROM legacy_customer_scd WHERE is_current ORDER BY customer_sk DESC
)
SELECT
    customer_id, if(customer_sk IS NULL, 'new', 'changed') AS change_type, customer_sk,
    if(customer_sk IS NULL, NULL, concat_ws(',',
        if(tracked[1] <> concat(s.customer_name), 'customer_name', NULL),
        if(tracked[2] <> concat(lower(s.email)), 'email', NULL),
        if(tracked[3] <> concat(s.city), 'city', NULL),
        if(tracked[4] <> concat(upper(trim(s.state, ' '))), 'state', NULL)
    )) AS changed_columns
FROM customer_winners LEFT JOIN standing AS s USING (customer_id)
WHERE opened_by = 2 AND changed_columns IS DISTINCT FROM ''
