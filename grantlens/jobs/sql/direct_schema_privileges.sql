-- uses: direct_grants
SELECT * EXCLUDE (object_level, table_name) FROM direct_grants WHERE object_level = 'schema'
