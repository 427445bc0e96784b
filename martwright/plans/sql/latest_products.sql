-- Each product's winner over the whole feed.
-- uses: ranked_products
SELECT * EXCLUDE (arrival, standing) FROM ranked_products WHERE standing = 1
