-- uses: final_sales, load_order_items_clean
SELECT order_item_id, order_id, fk_tempo_sk, revenue_net
FROM final_sales ANTI JOIN load_order_items_clean USING (order_id, order_item_id)
