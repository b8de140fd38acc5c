-- uses: direct_grants
SELECT * EXCLUDE (object_level, schema_name, table_name) FROM direct_grants WHERE object_level = 'catalog'
