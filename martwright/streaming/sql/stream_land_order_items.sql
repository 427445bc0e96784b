-- uses: line_rows
SELECT
    arrival::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    max(arrival) AS last_ingested_at
FROM line_rows
GROUP BY ALL
