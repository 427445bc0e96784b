-- uses: feed_rows
SELECT
    run_no, table_name, arrival::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT row_key) AS key_count,
    count(*) FILTER (landed_by = run_no) AS appended
FROM (
    SELECT *, if(
        arrival > '2024-02-15 12:00:00' OR arrival >= '2023-11-24 12:00:00' AND arrival < '2023-12-04 12:00:00', 2, 1
    ) AS landed_by
    FROM feed_rows
)
JOIN (VALUES (1), (2), (3)) AS runs(run_no) ON landed_by <= run_no
GROUP BY run_no, table_name, ingest_date
