-- Every grant once for each principal behind its grantee, and whether it serves for reading at its level.
-- uses: audited_grants, resolve_expanded
SELECT *,
       privilege_type IN ('ALL_PRIVILEGES', 'OWNER') OR privilege_type = CASE object_level
           WHEN 'catalog' THEN 'USE_CATALOG' WHEN 'schema' THEN 'USE_SCHEMA' ELSE 'SELECT' END AS qualifies
FROM audited_grants JOIN resolve_expanded ON grantee = grantee_key
