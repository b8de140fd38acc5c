-- uses: table_uses
SELECT principal_name, table_catalog, table_schema, table_name,
       count(*) FILTER (action = 'READ') AS read_count, count(*) FILTER (action = 'WRITE') AS write_count,
       max(used_at) FILTER (action = 'READ') AS last_read_at, max(used_at) FILTER (action = 'WRITE') AS last_write_at
FROM table_uses
GROUP BY ALL
