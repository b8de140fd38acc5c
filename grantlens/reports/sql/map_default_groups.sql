-- uses: audited_grants
SELECT grantee, count(*) AS grant_count,
       CASE WHEN regexp_full_match(grantee, '_workspace_admins_[\pL\pN_]+_7301946285510427\n?') THEN 'admins'
            WHEN regexp_full_match(grantee, '_workspace_users_[\pL\pN_]+_7301946285510427\n?') THEN 'users'
       END AS workspace_group
FROM audited_grants
WHERE grantee IS NOT NULL
GROUP BY grantee
