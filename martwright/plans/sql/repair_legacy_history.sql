-- uses: inherited_versions
WITH marked AS (
    SELECT
        *,
        [concat(customer_name), concat(lower(email)), concat(trim(city, ' ')), concat(upper(trim(state, ' ')))]
            AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY effective_start, customer_sk)
            AS opens
    FROM inherited_versions
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY effective_start, customer_sk) AS run FROM marked
)
SELECT
    v.customer_sk, v.customer_id, head.customer_sk AS kept_sk,
    strftime(head.effective_start, '%Y-%m-%d %H:%M:%S') AS effective_start,
    strftime(ifnull(successor.effective_start, '9999-12-31'), '%Y-%m-%d %H:%M:%S') AS effective_end,
    successor.run IS NULL AS is_current
FROM numbered AS v
JOIN (FROM numbered WHERE opens) AS head USING (customer_id, run)
LEFT JOIN (FROM numbered WHERE opens) AS successor
    ON successor.customer_id = v.customer_id AND successor.run = v.run + 1
