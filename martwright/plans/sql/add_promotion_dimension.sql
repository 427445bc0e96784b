-- uses: final_sales, sold_in_run, lines_after_run
WITH members AS (
    SELECT promotion_id, row_number() OVER (ORDER BY min(run_no), promotion_id) AS promotion_sk
    FROM lines_after_run
    WHERE promotion_id <> ''
    GROUP BY promotion_id
)
SELECT
    f.order_id, f.order_item_id, f.fk_tempo_sk, ifnull(promotion_sk, 0) AS fk_promotion_sk, members.promotion_id,
    f.discount_amount, f.revenue_net
FROM final_sales AS f
JOIN sold_in_run AS s ON s.run_no = f.written_by AND s.order_item_id = f.order_item_id
JOIN lines_after_run AS l ON l.run_no = s.run_no AND l.order_id = s.order_id AND l.product_id = s.product_id
LEFT JOIN members ON members.promotion_id = l.promotion_id
