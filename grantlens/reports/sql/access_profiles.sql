-- uses: table_read_access
SELECT principal_type, principal_id, len(readable) AS table_count,
       count(*) OVER (PARTITION BY readable) AS profile_size,
       first_value(principal_type) OVER alike AS leader_type, first_value(principal_id) OVER alike AS leader_id
FROM (
    SELECT principal_type, principal_id, list_sort(list([catalog_name, schema_name, table_name])) AS readable
    FROM table_read_access
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY readable ORDER BY principal_type, principal_id)
