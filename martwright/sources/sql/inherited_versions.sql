-- The inherited customer history with its bounds in UTC, and the hash that each version has once gaps are filled.
SELECT
    * REPLACE (
        make_timestamp(epoch_us(effective_start)) AS effective_start,
        make_timestamp(epoch_us(effective_end)) AS effective_end
    ),
    coalesce(row_hash, sha256(concat(customer_name, '||', lower(email), '||', city, '||', upper(trim(state, ' ')))))
        AS filled_hash
FROM legacy_customer_scd
