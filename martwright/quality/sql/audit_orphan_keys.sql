-- uses: feed_rows
WITH children AS (
    SELECT 'order_customer' AS link, 'bronze_customers' AS parent, customer_id AS key_value, ingested_at
    FROM bronze_orders
    UNION ALL SELECT 'line_order', 'bronze_orders', order_id, ingested_at FROM bronze_order_items
    UNION ALL SELECT 'line_product', 'bronze_products', product_id, ingested_at FROM bronze_order_items
)
SELECT
    link, key_value, count(*) AS child_rows, make_timestamp(epoch_us(min(ingested_at))) AS first_seen,
    EXISTS (FROM feed_rows WHERE table_name = parent AND upper(trim(row_key, ' ')) = upper(trim(key_value, ' ')))
        AS near_match
FROM children ANTI JOIN feed_rows ON table_name = parent AND row_key = key_value
WHERE key_value IS NOT NULL
GROUP BY link, parent, key_value
