WITH feed_cells AS (
    SELECT 'bronze_products' AS table_name, [*COLUMNS(* EXCLUDE (ingested_at))] AS cells FROM bronze_products
    UNION ALL SELECT 'bronze_customers', [*COLUMNS(* EXCLUDE (ingested_at))] FROM bronze_customers
    UNION ALL SELECT 'bronze_orders', [*COLUMNS(* EXCLUDE (ingested_at))] FROM bronze_orders
    UNION ALL SELECT 'bronze_order_items', [*COLUMNS(* EXCLUDE (ingested_at))] FROM bronze_order_items
    UNION ALL SELECT unnest(['bronze_products', 'bronze_customers', 'bronze_orders', 'bronze_order_items']), NULL
)
SELECT
    table_name, count(cells) AS row_count,
    ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    ifnull(sum(len([cell FOR cell IN cells IF cell = ''])), 0)::BIGINT AS empty_cells
FROM feed_cells
GROUP BY table_name
