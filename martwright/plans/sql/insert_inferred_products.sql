SELECT
    product_sk, product_sk AS legacy_sk, nk_product_id, product_name,
    make_timestamp(epoch_us(last_update)) AS last_update, false AS inferred
FROM legacy_product_dim
UNION ALL
SELECT
    (SELECT greatest(max(product_sk), 0) FROM legacy_product_dim) + row_number() OVER (ORDER BY product_id), NULL,
    product_id, 'Desconhecido', make_timestamp(epoch_us(min(ingested_at))), true
FROM bronze_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT nk_product_id FROM legacy_product_dim)
GROUP BY product_id
