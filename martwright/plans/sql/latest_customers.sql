-- Each customer's winner over the whole feed.
-- uses: ranked_customers
SELECT * FROM ranked_customers WHERE standing = 1
