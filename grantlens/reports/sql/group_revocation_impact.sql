-- uses: resolve_flat, explain_read_access
WITH lost AS (
    SELECT DISTINCT via[1] AS grantee_key, [principal_type, principal_id] AS reader,
           [catalog_name, schema_name, table_name] AS readable
    FROM (SELECT *, unnest([catalog_via, schema_via, table_via]) AS via FROM explain_read_access)
    WHERE len(via) = 1
)
SELECT grantee_key, principal_id AS group_id, count(reader) AS lost_access,
       count(DISTINCT reader) AS affected_principals, count(DISTINCT readable) AS affected_tables
FROM resolve_flat LEFT JOIN lost USING (grantee_key)
WHERE principal_type = 'group'
GROUP BY ALL
