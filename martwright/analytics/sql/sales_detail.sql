-- uses: latest_lines, latest_orders, latest_products
SELECT
    order_id, product_id, order_date, customer_id, order_status, category, subcategory,
    quantity, unit_price, discount_amount, revenue_net
FROM latest_lines JOIN latest_orders USING (order_id) LEFT JOIN latest_products USING (product_id)
