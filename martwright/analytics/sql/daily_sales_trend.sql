-- uses: sales_detail
WITH daily AS (SELECT product_id, order_date, sum(revenue_net) AS net FROM sales_detail GROUP BY ALL)
SELECT
    d.product_id, d.order_date, ifnull(d.net, 0)::DECIMAL(28, 2) AS revenue_net,
    ifnull(sum(e.net) FILTER (d.order_date - e.order_date < 7), 0)::DECIMAL(28, 2) AS revenue_7d,
    ifnull(sum(e.net) FILTER (d.order_date - e.order_date < day(d.order_date)), 0)::DECIMAL(28, 2) AS revenue_mtd,
    ifnull(sum(e.net) FILTER (d.order_date - e.order_date = 7), 0)::DECIMAL(28, 2) AS revenue_week_before
FROM daily AS d JOIN daily AS e ON e.product_id = d.product_id AND d.order_date - e.order_date BETWEEN 0 AND 30
GROUP BY d.product_id, d.order_date, d.net
