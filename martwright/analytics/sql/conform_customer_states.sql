-- uses: latest_customers
WITH aliases AS (
    SELECT state_code, unnest(['code', 'name']) AS kind, unnest([state_code, state_name]) AS alias FROM state_names
)
SELECT DISTINCT ON (customer_id)
    customer_id, state, state_code, ifnull(kind, if(folded <> '', 'unknown', 'missing')) AS matched_by
FROM (SELECT *, lower(trim(strip_accents(state), e' \t')) AS folded FROM latest_customers)
LEFT JOIN aliases ON lower(trim(strip_accents(alias), e' \t')) = folded
ORDER BY kind, state_code
