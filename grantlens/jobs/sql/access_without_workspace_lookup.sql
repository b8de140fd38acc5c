-- with: name_matches = name_matches_without_default_groups
-- uses: read_and_write_access
SELECT * FROM read_and_write_access
