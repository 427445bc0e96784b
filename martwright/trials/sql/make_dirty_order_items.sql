-- `k` is the line's number shifted by a multiple of every period used, so that its remainders are not negative.
-- uses: time_spellings
WITH numbered AS (
    SELECT *, 37 * l_orderkey + row_number() OVER (
        PARTITION BY l_orderkey
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST, l_shipdate NULLS FIRST,
                 l_quantity NULLS FIRST, l_extendedprice NULLS FIRST, l_discount NULLS FIRST
    ) AS line_no
    FROM lineitem
), copies AS (
    SELECT
        *, line_no % 279_720 + 279_720 AS k, try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS price,
        round(price::DECIMAL(19, 2) * try_cast(l_discount::VARCHAR AS DECIMAL(18, 2)), 2) AS discount,
        unnest([0, 1]) AS revision
    FROM numbered LEFT JOIN orders ON o_orderkey = l_orderkey
)
SELECT
    'OI' || (10000000 + line_no) AS order_item_id, 'O' || (100000 + l_orderkey) AS order_id,
    'P' || (100000 + l_partkey) AS product_id, try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2))::VARCHAR AS quantity,
    replace(price::VARCHAR, '.', if(k % 7 = 0, ',', '.')) AS unit_price,
    if(k % 7 = 1, NULL, try_cast(discount AS DECIMAL(18, 2))::VARCHAR) AS discount_amount,
    if(k % 7 = 2, NULL, printf('PR%04d', k % 999 + 1)) AS promotion_id, spellings[k % 8 + 1] AS updated_at, revision
FROM copies LEFT JOIN time_spellings ON moment = o_orderdate + to_days(revision)
WHERE revision = 0 OR k % 20 = 1
