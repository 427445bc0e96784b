-- Each feed gets a row without an arrival, which counts for nothing but keeps the columns of an empty feed.
WITH placeholder AS (
    SELECT NULL AS ingested_at
), cells AS (
    SELECT 'bronze_products' AS table_name, * FROM (FROM bronze_products UNION ALL BY NAME FROM placeholder)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'bronze_customers', * FROM (FROM bronze_customers UNION ALL BY NAME FROM placeholder)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'bronze_orders', * FROM (FROM bronze_orders UNION ALL BY NAME FROM placeholder)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
    UNION ALL
    SELECT 'bronze_order_items', * FROM (FROM bronze_order_items UNION ALL BY NAME FROM placeholder)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingested_at))))
)
SELECT
    table_name, column_name, count(ingested_at) AS row_count, row_count - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count, count(DISTINCT lower(trim(cell, ' '))) AS distinct_folded,
    max(length(cell))::INT AS max_length
FROM cells
GROUP BY table_name, column_name
