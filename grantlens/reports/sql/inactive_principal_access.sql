-- uses: access_levels, directory_records, direct_grants
SELECT principal_type, principal_id, a.principal, catalog_name, count(*) AS read_tables,
       count(*) FILTER (access_level = 'write') AS write_tables, count(personal) AS direct_tables
FROM access_levels a
JOIN directory_records USING (principal_type, principal_id)
LEFT JOIN (
    SELECT DISTINCT principal_type, principal_id, catalog_name, schema_name, table_name, true AS personal
    FROM direct_grants
    WHERE privilege_type IN ('SELECT', 'ALL_PRIVILEGES', 'OWNER')
) USING (principal_type, principal_id, catalog_name, schema_name, table_name)
WHERE NOT active
GROUP BY ALL
