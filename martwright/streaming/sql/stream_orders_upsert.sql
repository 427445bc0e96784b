-- uses: ranked_orders
SELECT DISTINCT ON (order_id) * EXCLUDE (order_time, arrival, standing)
FROM ranked_orders
WHERE order_date >= arrival::DATE - 60
ORDER BY standing
