-- uses: access_levels
SELECT CASE grouping(catalog_name, schema_name) WHEN 0 THEN 'schema' WHEN 1 THEN 'catalog' ELSE 'total' END
           AS rollup_level,
       catalog_name, schema_name, count(*) AS access_count,
       count(DISTINCT (catalog_name, schema_name, table_name)) AS table_count,
       count(DISTINCT (principal_type, principal_id)) AS reader_count,
       count(DISTINCT (principal_type, principal_id)) FILTER (access_level = 'write') AS writer_count
FROM access_levels
GROUP BY ROLLUP (catalog_name, schema_name)
