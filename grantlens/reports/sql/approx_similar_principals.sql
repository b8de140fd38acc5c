-- uses: table_read_access
WITH sized AS (
    SELECT [principal_type, principal_id] AS reader, catalog_name, schema_name, table_name,
           count(*) OVER (PARTITION BY principal_type, principal_id) AS size
    FROM table_read_access
)
SELECT a.reader[1] AS type_a, a.reader[2] AS id_a, b.reader[1] AS type_b, b.reader[2] AS id_b,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM sized a JOIN sized b USING (catalog_name, schema_name, table_name)
WHERE a.reader < b.reader
GROUP BY ALL
HAVING 5 * count(*) >= 4 * (max(a.size + b.size) - count(*))
