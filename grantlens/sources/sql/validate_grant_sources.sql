WITH checked AS (
    SELECT 'info_catalogs' AS source_table, catalog_owner AS grantee, '' AS schema_name, '' AS privilege_type,
           true AS listed, to_json(t)::VARCHAR AS content
    FROM info_catalogs t
    UNION ALL
    SELECT 'info_schemata', schema_owner, schema_name, '',
           EXISTS (FROM info_catalogs o WHERE o.catalog_name = t.catalog_name), to_json(t)::VARCHAR
    FROM info_schemata t
    UNION ALL
    SELECT 'info_tables', table_owner, table_schema, '',
           EXISTS (FROM info_schemata WHERE catalog_name = table_catalog AND schema_name = table_schema),
           to_json(t)::VARCHAR
    FROM info_tables t
    UNION ALL
    SELECT 'catalog_privileges', grantee, '', privilege_type,
           EXISTS (FROM info_catalogs o WHERE o.catalog_name = t.catalog_name),
           to_json([grantee, catalog_name, privilege_type])::VARCHAR
    FROM catalog_privileges t
    UNION ALL
    SELECT 'schema_privileges', grantee, schema_name, privilege_type,
           EXISTS (FROM info_schemata o WHERE o.catalog_name = t.catalog_name AND o.schema_name = t.schema_name),
           to_json([grantee, catalog_name, schema_name, privilege_type])::VARCHAR
    FROM schema_privileges t
    UNION ALL
    SELECT 'table_privileges', grantee, table_schema, privilege_type,
           EXISTS (FROM info_tables o
                   WHERE o.table_catalog = t.table_catalog AND o.table_schema = t.table_schema
                     AND o.table_name = t.table_name),
           to_json([grantee, table_catalog, table_schema, table_name, privilege_type])::VARCHAR
    FROM table_privileges t
)
SELECT source_table, count(content) AS row_count,
       count(content) - count(grantee) AS null_grantees,
       count(content) - count(schema_name) AS null_schemas,
       count(content) - count(privilege_type) AS null_privileges,
       count(*) FILTER (NOT listed) AS dangling_rows,
       count(content) - count(DISTINCT content) AS repeated_rows
FROM (VALUES ('info_catalogs'), ('info_schemata'), ('info_tables'),
             ('catalog_privileges'), ('schema_privileges'), ('table_privileges')) AS sources (source_table)
LEFT JOIN checked USING (source_table)
GROUP BY ALL
