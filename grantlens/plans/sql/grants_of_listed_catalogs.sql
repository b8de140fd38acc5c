-- uses: all_grants
SELECT * FROM all_grants WHERE catalog_name IN (SELECT catalog_name FROM info_catalogs)
