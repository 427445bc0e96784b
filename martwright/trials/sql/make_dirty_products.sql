-- `k` is the key shifted by a multiple of every period used, so that its remainders are not negative.
-- uses: time_spellings
WITH copies AS (
    SELECT
        *, p_partkey % 640_200 + 640_200 AS k, try_cast(p_retailprice::VARCHAR AS DECIMAL(18, 2)) AS price,
        unnest([0, 1]) AS revision
    FROM part
)
SELECT
    'P' || (100000 + p_partkey) AS product_id, p_name AS product_name, p_type AS category,
    if(k % 10 = 1, NULL, 'S' || p_size) AS subcategory, if(k % 10 = 2 OR revision = 1, NULL, p_brand) AS brand,
    round(price::DECIMAL(28, 2) * 0.60, 2)::VARCHAR AS cost_price, price::VARCHAR AS list_price,
    ['true', '1', 'yes', 'false', '0', 'no', 'True', 'False'][k % 8 + 1] AS is_active,
    spellings[k % 8 + 1] AS last_update, revision
FROM copies
JOIN time_spellings ON moment = if(revision = 1, DATE '2001-07-15', DATE '2001-01-01' + (k % 150)::INT)
WHERE k % 97 <> 5 AND (revision = 0 OR k % 33 = 1)
