-- The scheduled loads.
SELECT * FROM (VALUES (1, TIMESTAMP '2024-02-15 12:00:00'), (2, TIMESTAMP '2024-04-01 12:00:00')) AS runs(run_no, as_of)
