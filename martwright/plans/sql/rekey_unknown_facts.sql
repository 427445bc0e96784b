-- uses: final_sales, load_orders_clean, load_customer_history
SELECT DISTINCT ON (order_item_id)
    order_item_id, fk_tempo_sk, v.customer_id, v.version,
    f.order_date BETWEEN effective_start::DATE AND effective_end::DATE AS covered, revenue_net
FROM final_sales AS f
JOIN load_orders_clean AS o USING (order_id)
JOIN load_customer_history AS v ON v.customer_id = o.customer_id
WHERE fk_customer_sk = 0
ORDER BY if(covered, -v.version, v.version)
