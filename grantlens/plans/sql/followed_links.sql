-- uses: group_links
SELECT * FROM group_links WHERE place <= 20
