-- The eight spellings, in layout order, of every moment that a generated feed can hold.
SELECT moment, [text || strftime(moment, ' %H:%M:%S') FOR text IN days] || days AS spellings
FROM (
    SELECT moment, [strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y/%m/%d'),
                    strftime(moment, '%d/%m/%Y'), strftime(moment, '%d-%m-%Y')] AS days
    FROM (
        SELECT unnest([o_orderdate, o_orderdate + INTERVAL 1 DAY]) AS moment FROM orders
        UNION FROM generate_series(TIMESTAMP '2001-01-01', TIMESTAMP '2001-12-31', INTERVAL 1 DAY)
    )
)
