-- uses: feed_rows, time_readings
WITH windows AS (
    SELECT *, unnest([1, 7, 30, 60, 90]) AS window_days
    FROM (SELECT unnest(['bronze_products', 'bronze_customers', 'bronze_orders', 'bronze_order_items']) AS table_name)
), lags AS (
    SELECT table_name, arrival, arrival::DATE - parsed::DATE AS days
    FROM feed_rows LEFT JOIN time_readings USING (raw_text)
)
SELECT
    table_name, window_days, count(days) AS dated_rows, count(arrival) - count(days) AS undated_rows,
    count(*) FILTER (days > window_days) AS missed_rows, count(*) FILTER (days < 0) AS future_rows,
    max(days)::INT AS max_lag_days
FROM windows LEFT JOIN lags USING (table_name)
GROUP BY table_name, window_days
