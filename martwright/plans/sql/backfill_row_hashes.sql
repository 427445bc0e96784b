-- uses: inherited_versions
SELECT customer_sk, filled_hash AS row_hash, v.row_hash IS NULL AS backfilled FROM inherited_versions AS v
