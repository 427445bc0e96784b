-- Every raw order with an id, typed and hashed.
-- uses: time_readings, number_readings
SELECT
    *,
    order_time::DATE AS order_date,
    sha256(concat(customer_id, '||', order_time::DATE, '||', order_status, '||', ifnull(total_amount, 0))) AS row_hash
FROM (
    SELECT
        order_id, customer_id, t.parsed AS order_time, upper(trim(order_status, ' ')) AS order_status,
        n.parsed AS total_amount, make_timestamp(epoch_us(ingested_at)) AS arrival
    FROM bronze_orders AS raw
    LEFT JOIN time_readings AS t ON t.raw_text = raw.order_date
    LEFT JOIN number_readings AS n ON n.raw_text = raw.total_amount
    WHERE order_id IS NOT NULL
)
