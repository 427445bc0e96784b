WITH sampled_orders AS (
    FROM bronze_orders
    WHERE order_id IN (SELECT order_id FROM bronze_orders WHERE ('0x' || sha256(customer_id)[:8])::BIGINT % 10 = 0)
), sampled_lines AS (
    FROM bronze_order_items SEMI JOIN sampled_orders USING (order_id)
)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze_customers' AS table_name, customer_id AS key_value
    FROM bronze_customers
    WHERE ('0x' || sha256(customer_id)[:8])::BIGINT % 10 = 0
    UNION ALL SELECT 'bronze_orders', order_id FROM sampled_orders
    UNION ALL SELECT 'bronze_order_items', order_item_id FROM sampled_lines
    UNION ALL SELECT 'bronze_products', product_id FROM bronze_products SEMI JOIN sampled_lines USING (product_id)
)
GROUP BY ALL
