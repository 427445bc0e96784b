-- Every raw product with an id, typed and hashed.
-- uses: time_readings, number_readings
SELECT
    *,
    sha256(concat(product_name, '||', category, '||', subcategory, '||', brand, '||', ifnull(cost_price, 0), '||',
                  ifnull(list_price, 0), '||', is_active, '||', last_update)) AS row_hash
FROM (
    SELECT
        product_id, product_name, category, subcategory, brand, c.parsed AS cost_price, l.parsed AS list_price,
        upper(is_active) AS is_active, t.parsed AS last_update, make_timestamp(epoch_us(ingested_at)) AS arrival
    FROM bronze_products AS raw
    LEFT JOIN time_readings AS t ON t.raw_text = raw.last_update
    LEFT JOIN number_readings AS c ON c.raw_text = raw.cost_price
    LEFT JOIN number_readings AS l ON l.raw_text = raw.list_price
    WHERE product_id IS NOT NULL
)
