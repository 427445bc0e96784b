-- Of any rows of one product, that with the lowest `standing` wins.
-- uses: product_rows
SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY last_update DESC, product_name DESC, category DESC, subcategory DESC, brand DESC,
             cost_price DESC, list_price DESC, is_active DESC
) AS standing
FROM product_rows
