-- uses: table_access_unlimited, read_and_write_access
SELECT principal_type, principal_id, principal, catalog_name, schema_name, table_name, table_access_label
FROM table_access_unlimited
ANTI JOIN read_and_write_access
    USING (principal_type, principal_id, catalog_name, schema_name, table_name, table_access_label)
