-- uses: feed_rows, time_readings
SELECT table_name, raw_text, layout::INT AS layout, parsed, count(*) AS row_count
FROM feed_rows LEFT JOIN time_readings USING (raw_text)
GROUP BY ALL
