-- The lines that each run restates, one per line id.
-- uses: orders_after_run, lines_after_run, products_after_run
SELECT DISTINCT ON (run_no, order_item_id)
    run_no, order_id, order_item_id, product_id, customer_id, order_date, quantity, unit_price, discount_amount,
    exact_gross, revenue_gross, revenue_net, strftime(order_date, '%Y%m%d')::INT AS fk_tempo_sk,
    product_sk AS fk_product_sk
FROM lines_after_run
JOIN orders_after_run AS o USING (run_no, order_id)
LEFT JOIN products_after_run USING (run_no, product_id)
WHERE order_item_id IS NOT NULL AND order_date >= o.as_of::DATE - 60
ORDER BY order_id DESC, product_id DESC
