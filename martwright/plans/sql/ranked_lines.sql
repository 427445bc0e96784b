-- The dated lines with both keys; of any rows of one pair, that with the lowest `standing` wins.
-- uses: line_rows
SELECT *, row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY updated_at DESC, order_item_id DESC, quantity DESC, unit_price DESC, discount_amount DESC,
             promotion_id DESC
) AS standing
FROM line_rows
WHERE updated_at IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
