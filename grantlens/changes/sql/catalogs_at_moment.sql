-- uses: last_object_changes
SELECT catalog_name, if(change_id IS NULL, catalog_owner, grantee) AS catalog_owner
FROM info_catalogs
LEFT JOIN (FROM last_object_changes WHERE object_level = 'catalog' AND change_type = 'SET_OWNER') USING (catalog_name)
