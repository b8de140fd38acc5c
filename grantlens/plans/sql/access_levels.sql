-- One row per principal and readable table, at the higher of its levels.
-- uses: read_and_write_access
SELECT principal_type, principal_id, principal, principal_display_name, catalog_name, schema_name, table_name,
       max(table_access_label) AS access_level
FROM read_and_write_access
GROUP BY ALL
