-- with: followed_links = group_links
-- uses: read_and_write_access
SELECT * FROM read_and_write_access
