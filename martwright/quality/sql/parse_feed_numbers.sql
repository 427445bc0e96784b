-- uses: number_cells, number_readings
SELECT
    column_name, raw_text, if(raw_text IS NULL AND column_name = 'discount_amount', 0, n.parsed) AS parsed,
    raw_text IS NOT NULL AND n.parsed IS NULL AS malformed, count(*) AS row_count
FROM number_cells LEFT JOIN number_readings AS n USING (raw_text)
GROUP BY ALL
