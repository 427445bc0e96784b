-- `k` is the key shifted by a multiple of every period used, so that its remainders are not negative.
-- uses: time_spellings
WITH copies AS (
    SELECT
        *, c_custkey % 600 + 600 AS k, unnest([0, 1]) AS revision,
        (SELECT max(o_orderdate) FROM orders WHERE o_custkey = c_custkey AND o_orderdate > '2001-07-01') AS last_order
    FROM customer
), placed AS (
    SELECT
        *, revision = 1 AND k % 50 IN (0, 10, 20) AS moved,
        (c_nationkey % 10 + 10 + moved::INT) % 10 AS entry,
        ['SP', 'RJ', 'MG', 'PR', 'RS', 'SC', 'BA', 'PE', 'CE', 'DF'][entry + 1] AS code
    FROM copies
    WHERE revision = 0 OR k % 10 = 0
)
SELECT
    'C' || (100000 + c_custkey) AS customer_id, c_name AS customer_name,
    if(k % 40 = 1, '', replace(c_name, '#', '') || '@example.org') AS email,
    if(k % 40 = 2, '', if(moved, 'Moved ', 'City ') || c_nationkey) AS city,
    CASE
        WHEN moved THEN code
        WHEN k % 15 = 1 THEN lower(code)
        WHEN k % 15 = 2 AND code = 'SP' THEN 'São Paulo'
        ELSE code
    END AS state,
    CASE
        WHEN k % 50 = 7 THEN '2000-01-01'
        WHEN k % 10 = 3 THEN '2001-04-02 00:00:00.123456'
        ELSE spellings[k % 8 + 1]
    END AS last_update_date,
    revision
FROM placed
JOIN time_spellings ON moment = if(revision = 1, ifnull(last_order, '2001-07-15'), DATE '2001-04-02' + (k % 30)::INT)
