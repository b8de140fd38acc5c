-- uses: all_grants, audited_catalogs
SELECT *
FROM all_grants
WHERE catalog_name IN (SELECT catalog_name FROM audited_catalogs)
  AND (object_level = 'catalog' OR schema_name <> 'information_schema')
