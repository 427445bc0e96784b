-- Each order's winner over the whole feed.
-- uses: ranked_orders
SELECT * FROM ranked_orders WHERE standing = 1
