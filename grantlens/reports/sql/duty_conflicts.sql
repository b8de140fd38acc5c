-- uses: access_levels
SELECT *
FROM (
    SELECT principal_type, principal_id, principal, 'can copy production data out' AS rule,
           count(*) FILTER (ends_with(catalog_name, '_prod')) AS first_tables,
           count(*) FILTER (access_level = 'write' AND catalog_name IN ('sandbox', 'partner-share')) AS second_tables
    FROM access_levels
    GROUP BY ALL
    UNION ALL
    SELECT principal_type, principal_id, principal, 'writes development and production',
           count(*) FILTER (ends_with(catalog_name, '_dev')), count(*) FILTER (ends_with(catalog_name, '_prod'))
    FROM access_levels
    WHERE access_level = 'write'
    GROUP BY ALL
)
WHERE first_tables > 0 AND second_tables > 0
