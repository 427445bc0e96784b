-- uses: latest_orders, inherited_versions
SELECT
    order_id, ifnull(v.customer_sk, 0) AS customer_sk, order_date, state,
    count(v.customer_sk) OVER (PARTITION BY order_id) AS matches
FROM latest_orders AS o
LEFT JOIN inherited_versions AS v
    ON v.customer_id = o.customer_id AND order_date BETWEEN effective_start::DATE AND effective_end::DATE
