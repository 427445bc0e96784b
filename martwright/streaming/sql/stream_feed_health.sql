-- uses: feed_rows, time_readings
SELECT
    table_name, time_bucket(INTERVAL 6 HOURS, arrival) - to_hours(hours_back) AS window_start, count(*) AS row_count,
    count(*) - count(row_key) AS null_keys, count(*) - count(parsed) AS undated_rows,
    count(*) FILTER (arrival > parsed + INTERVAL 168 HOURS) AS late_rows
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM feed_rows) LEFT JOIN time_readings USING (raw_text)
GROUP BY ALL
