-- uses: valid_changes
SELECT table_catalog, date_trunc('hour', changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (change_type = 'GRANT') AS grant_count,
       count(*) FILTER (change_type = 'REVOKE') AS revoke_count,
       count(DISTINCT grantee) AS grantee_count
FROM valid_changes
GROUP BY ALL
