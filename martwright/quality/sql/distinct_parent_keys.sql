-- uses: feed_rows
SELECT table_name, row_key AS key_value, min(arrival) AS first_seen, max(arrival) AS last_seen
FROM feed_rows
WHERE table_name <> 'bronze_order_items'
GROUP BY ALL
