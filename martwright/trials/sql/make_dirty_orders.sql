-- `k` is the key shifted by a multiple of every period used, so that its remainders are not negative.
-- uses: time_spellings
WITH copies AS (
    SELECT
        *, o_orderkey % 84_840 + 84_840 AS k, try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2))::VARCHAR AS total,
        ['delivered', 'shipped', 'processing', 'cancelled', 'returned'][(k + 1) % 5 + 1] AS status,
        unnest([0, 1]) AS revision
    FROM orders
)
SELECT
    'O' || (100000 + o_orderkey) AS order_id, if(k % 20 = 0, NULL, 'C' || (100000 + o_custkey)) AS customer_id,
    if(k % 101 = 0, 'n/a', spellings[k % 8 + 1]) AS order_date,
    CASE
        WHEN revision = 1 THEN 'shipped'
        WHEN k % 12 = 1 THEN upper(status)
        WHEN k % 12 = 2 THEN upper(status[1]) || status[2:]
        ELSE status
    END AS order_status,
    if(k % 7 = 0, replace(total, '.', ','), total) AS total_amount, revision
FROM copies LEFT JOIN time_spellings ON moment = o_orderdate
WHERE revision = 0 OR k % 40 = 1
