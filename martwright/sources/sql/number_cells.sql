-- Every cell of the feeds' number columns.
SELECT 'cost_price' AS column_name, cost_price AS raw_text FROM bronze_products
UNION ALL SELECT 'list_price', list_price FROM bronze_products
UNION ALL SELECT 'total_amount', total_amount FROM bronze_orders
UNION ALL SELECT 'quantity', quantity FROM bronze_order_items
UNION ALL SELECT 'unit_price', unit_price FROM bronze_order_items
UNION ALL SELECT 'discount_amount', discount_amount FROM bronze_order_items
