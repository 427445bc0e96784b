-- Sets grow by one product at a time, from the occurrences of the frequent sets of the size before.
-- uses: latest_lines
WITH RECURSIVE members AS (
    SELECT order_id, product_id, count(DISTINCT order_id) OVER () AS total,
           count(*) OVER (PARTITION BY product_id) AS held
    FROM latest_lines
    QUALIFY held >= 3 AND held * 5000 >= total
), occurrences AS (
    SELECT order_id, [product_id] AS items, held AS baskets, held::DOUBLE AS expected FROM members
    UNION ALL
    SELECT order_id, list_append(items, product_id), count(*) OVER (PARTITION BY items, product_id) AS together,
           expected * held / total
    FROM occurrences JOIN members USING (order_id)
    WHERE len(items) < 4 AND product_id > items[-1]
    QUALIFY together >= 3 AND together * 5000 >= total
)
SELECT DISTINCT
    items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    len(items)::INT AS set_size, baskets, baskets / expected AS lift
FROM occurrences
WHERE len(items) > 1
