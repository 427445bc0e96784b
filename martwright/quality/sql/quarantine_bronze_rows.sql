-- Each row's checked cells are listed in the order of the checks, and the first that fails is reported.
-- uses: time_readings, number_readings
WITH checked AS (
    SELECT 'bronze_products' AS table_name, ingested_at, 1 AS keys,
           ['product_id', 'last_update', 'cost_price', 'list_price'] AS names,
           [product_id, last_update, cost_price, list_price] AS cells
    FROM bronze_products
    UNION ALL
    SELECT 'bronze_customers', ingested_at, 1, ['customer_id', 'last_update_date'], [customer_id, last_update_date]
    FROM bronze_customers
    UNION ALL
    SELECT 'bronze_orders', ingested_at, 1,
           ['order_id', 'order_date', 'total_amount'],
           [order_id, order_date, total_amount]
    FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_items', ingested_at, 3,
           ['order_item_id', 'order_id', 'product_id', 'updated_at', 'quantity', 'unit_price', 'discount_amount'],
           [order_item_id, order_id, product_id, updated_at, quantity, unit_price, discount_amount]
    FROM bronze_order_items
), checks AS (
    SELECT *, unnest(names) AS column_name, unnest(cells) AS raw_value, generate_subscripts(cells, 1) AS step
    FROM (SELECT *, row_number() OVER () AS row_no FROM checked)
)
SELECT DISTINCT ON (row_no)
    table_name, cells[1] AS row_key,
    CASE WHEN step <= keys THEN 'null_key' WHEN step = keys + 1 THEN 'bad_time' ELSE 'bad_number' END AS reason,
    column_name, raw_value, make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM checks
LEFT JOIN time_readings AS t ON t.raw_text = raw_value
LEFT JOIN number_readings AS n ON n.raw_text = raw_value
WHERE CASE reason
    WHEN 'null_key' THEN raw_value IS NULL
    WHEN 'bad_time' THEN t.parsed IS NULL
    ELSE raw_value IS NOT NULL AND n.parsed IS NULL
END
ORDER BY step
