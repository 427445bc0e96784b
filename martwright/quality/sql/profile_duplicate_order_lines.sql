SELECT *, row_number() OVER (ORDER BY row_count DESC, order_id NULLS FIRST, product_id NULLS FIRST) <= 5 AS top_five
FROM (SELECT order_id, product_id, count(*) AS row_count FROM bronze_order_items GROUP BY ALL)
WHERE row_count > 1
