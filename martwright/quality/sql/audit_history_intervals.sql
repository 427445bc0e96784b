-- uses: inherited_versions
WITH checked AS (
    SELECT customer_sk, customer_id, MAP {
        'backward': effective_end < effective_start,
        'empty': effective_end = effective_start,
        'gap': effective_start > max(effective_end) OVER earlier,
        'overlap': effective_start < max(effective_end) OVER earlier,
        'wrong_flag': is_current <> (effective_end = '9999-12-31'),
        'extra_current': is_current AND bool_or(is_current) OVER later,
        'no_current': count(*) OVER later = 0 AND NOT bool_or(is_current) OVER (PARTITION BY customer_id)
    } AS issues
    FROM inherited_versions
    WINDOW
        earlier AS (
            PARTITION BY customer_id ORDER BY effective_start, customer_sk
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        later AS (
            PARTITION BY customer_id ORDER BY effective_start, customer_sk
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        )
)
SELECT customer_sk, unnest([issue FOR issue IN map_keys(issues) IF issues[issue]]) AS issue, customer_id FROM checked
