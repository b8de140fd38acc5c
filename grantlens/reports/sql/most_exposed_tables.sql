-- uses: access_levels
SELECT *,
       row_number() OVER (
           PARTITION BY catalog_name ORDER BY reader_count DESC, writer_count DESC, schema_name, table_name
       )::INTEGER AS exposure_rank
FROM (
    SELECT catalog_name, schema_name, table_name, count(*) AS reader_count,
           count(*) FILTER (access_level = 'write') AS writer_count
    FROM access_levels
    GROUP BY ALL
)
QUALIFY exposure_rank <= 10
