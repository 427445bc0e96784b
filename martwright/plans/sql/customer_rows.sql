-- Every raw customer form with an id, normalised and hashed.
-- uses: time_readings
SELECT
    *,
    [concat(customer_name), concat(email), concat(city), concat(state)] AS tracked,
    sha256(array_to_string(tracked, '||')) AS row_hash
FROM (
    SELECT
        customer_id, customer_name, lower(email) AS email, city, upper(trim(state, ' ')) AS state,
        t.parsed AS saved_at, make_timestamp(epoch_us(ingested_at)) AS arrival
    FROM bronze_customers AS raw
    LEFT JOIN time_readings AS t ON t.raw_text = raw.last_update_date
    WHERE customer_id IS NOT NULL
)
