-- Each line's winner over the whole feed.
-- uses: ranked_lines
SELECT * FROM ranked_lines WHERE standing = 1
