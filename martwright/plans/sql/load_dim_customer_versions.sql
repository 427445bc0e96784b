-- uses: versions_after_run
SELECT * EXCLUDE (run_no, published_text, current_hash, version_hash) REPLACE (version_hash AS row_hash)
FROM versions_after_run
WHERE run_no = 2
