-- uses: directory_principals
SELECT principal, principal_type, principal_id, count(*) OVER (PARTITION BY principal) AS candidate_count,
       row_number() OVER (
           PARTITION BY principal
           ORDER BY list_position(['user', 'service_principal', 'group'], principal_type), principal_id
       ) AS match_rank
FROM directory_principals
QUALIFY candidate_count > 1
