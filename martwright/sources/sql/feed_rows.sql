-- Every row of the four feeds: its first column, its time text and its arrival in UTC.
SELECT table_name, row_key, raw_text, make_timestamp(epoch_us(ingested_at)) AS arrival
FROM (
    SELECT 'bronze_products' AS table_name, product_id AS row_key, last_update AS raw_text, ingested_at
    FROM bronze_products
    UNION ALL SELECT 'bronze_customers', customer_id, last_update_date, ingested_at FROM bronze_customers
    UNION ALL SELECT 'bronze_orders', order_id, order_date, ingested_at FROM bronze_orders
    UNION ALL SELECT 'bronze_order_items', order_item_id, updated_at, ingested_at FROM bronze_order_items
)
