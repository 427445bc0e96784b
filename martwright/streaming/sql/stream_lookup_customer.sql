-- uses: ranked_orders, inherited_versions
SELECT DISTINCT ON (order_id, standing)
    order_id, o.customer_id, order_date, arrival AS ingested_at, ifnull(v.customer_sk, 0) AS customer_sk,
    upper(trim(state, ' ')) AS state
FROM ranked_orders AS o
LEFT JOIN inherited_versions AS v
    ON v.customer_id = o.customer_id AND effective_start::DATE <= order_date AND order_date < effective_end::DATE
ORDER BY v.customer_sk DESC
