-- uses: latest_products
WITH written AS (
    SELECT
        ifnull(product_sk, (SELECT greatest(max(product_sk), 0) FROM legacy_product_dim)
                           + row_number() OVER (PARTITION BY product_sk IS NULL ORDER BY product_id)) AS product_sk,
        old.product_sk AS legacy_sk,
        fed.* RENAME (product_id AS nk_product_id),
        if(old.product_sk IS NULL, 'inserted', 'updated') AS action
    FROM latest_products AS fed LEFT JOIN legacy_product_dim AS old ON old.nk_product_id = product_id
    WHERE fed.row_hash IS DISTINCT FROM old.row_hash
)
FROM written
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(last_update)) AS last_update), product_sk AS legacy_sk, 'kept' AS action
FROM legacy_product_dim ANTI JOIN written USING (nk_product_id)
