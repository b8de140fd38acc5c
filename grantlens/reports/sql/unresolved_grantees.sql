-- uses: audited_grants, resolve_flat
SELECT grantee,
       count(*) FILTER (object_level = 'catalog') AS catalog_grants,
       count(*) FILTER (object_level = 'schema') AS schema_grants,
       count(*) FILTER (object_level = 'table') AS table_grants
FROM audited_grants ANTI JOIN resolve_flat ON grantee = grantee_key
WHERE grantee IS NOT NULL
GROUP BY grantee
