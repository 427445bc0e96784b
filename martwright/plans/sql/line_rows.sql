-- Every raw order line, typed, hashed and valued.
-- uses: time_readings, number_readings
SELECT
    *,
    sha256(concat_ws('||', ifnull(quantity, 0), ifnull(unit_price, 0), ifnull(discount_amount, 0), updated_at))
        AS row_hash,
    quantity::DECIMAL(19, 2) * unit_price AS exact_gross,
    try_cast(round(exact_gross, 2) AS DECIMAL(18, 2)) AS revenue_gross,
    try_cast(round(exact_gross - ifnull(discount_amount, 0), 2) AS DECIMAL(18, 2)) AS revenue_net
FROM (
    SELECT
        order_item_id, order_id, product_id, promotion_id, q.parsed AS quantity, p.parsed AS unit_price,
        if(raw.discount_amount IS NULL, 0, d.parsed) AS discount_amount, t.parsed AS updated_at,
        make_timestamp(epoch_us(ingested_at)) AS arrival
    FROM bronze_order_items AS raw
    LEFT JOIN time_readings AS t ON t.raw_text = raw.updated_at
    LEFT JOIN number_readings AS q ON q.raw_text = raw.quantity
    LEFT JOIN number_readings AS p ON p.raw_text = raw.unit_price
    LEFT JOIN number_readings AS d ON d.raw_text = raw.discount_amount
)
