-- uses: product_rows
WITH states AS (
    SELECT DISTINCT ON (product_id, last_update) product_id, last_update, [cost_price, list_price] AS prices
    FROM product_rows
    WHERE last_update IS NOT NULL AND (cost_price IS NOT NULL OR list_price IS NOT NULL)
    ORDER BY cost_price DESC NULLS LAST, list_price DESC NULLS LAST
), openings AS (
    FROM states QUALIFY prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY product_id ORDER BY last_update)
)
SELECT
    product_id, (row_number() OVER successive)::INT AS version, prices[1] AS cost_price, prices[2] AS list_price,
    last_update::VARCHAR AS effective_start,
    ifnull(lead(last_update) OVER successive, '9999-12-31')::VARCHAR AS effective_end,
    lead(last_update) OVER successive IS NULL AS is_current
FROM openings
WINDOW successive AS (PARTITION BY product_id ORDER BY last_update)
