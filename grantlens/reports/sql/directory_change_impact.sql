-- uses: audit_from_directory_pages, read_and_write_access
SELECT principal_type, principal_id, catalog_name, schema_name, table_name,
       coalesce(max(table_access_label) FILTER (NOT is_after), 'none') AS access_before,
       coalesce(max(table_access_label) FILTER (is_after), 'none') AS access_after
FROM (SELECT *, false AS is_after FROM read_and_write_access UNION ALL SELECT *, true FROM audit_from_directory_pages)
GROUP BY ALL
HAVING access_before <> access_after
