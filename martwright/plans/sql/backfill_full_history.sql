-- uses: latest_lines, latest_orders, latest_products, latest_customers
SELECT DISTINCT ON (order_item_id)
    order_id, order_item_id, strftime(order_date, '%Y%m%d')::INT AS fk_tempo_sk, quantity, revenue_gross, revenue_net,
    p.product_id, c.customer_id
FROM latest_lines AS l
JOIN latest_orders AS o USING (order_id)
LEFT JOIN latest_products AS p ON p.product_id = l.product_id
LEFT JOIN latest_customers AS c ON c.customer_id = o.customer_id AND ifnull(saved_at::DATE, '2024-04-01') <= order_date
WHERE order_item_id IS NOT NULL
ORDER BY order_id DESC, l.product_id DESC
