-- uses: direct_grants
SELECT catalog_name, object_level, principal_type,
       count(*) FILTER (privilege_type = 'OWNER') AS owner_grants,
       count(*) FILTER (privilege_type = 'ALL_PRIVILEGES') AS all_privileges_grants,
       count(*) FILTER (privilege_type = 'SELECT') AS select_grants,
       count(*) FILTER (privilege_type = 'MODIFY') AS modify_grants,
       count(*) FILTER (privilege_type IN ('USE_CATALOG', 'USE_SCHEMA')) AS use_grants,
       count(*) - owner_grants - all_privileges_grants - select_grants - modify_grants - use_grants AS other_grants
FROM (SELECT DISTINCT * FROM direct_grants)
GROUP BY catalog_name, object_level, principal_type
