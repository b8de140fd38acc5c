-- uses: directory_principals, access_levels
SELECT principal_type, principal_id, p.principal,
       count(DISTINCT catalog_name) AS catalog_count,
       count(DISTINCT (catalog_name, schema_name)) FILTER (access_level IS NOT NULL) AS schema_count,
       count(access_level) AS read_tables,
       count(*) FILTER (access_level = 'write') AS write_tables
FROM directory_principals p LEFT JOIN access_levels USING (principal_type, principal_id)
WHERE principal_type <> 'group'
GROUP BY ALL
