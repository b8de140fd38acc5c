-- uses: direct_grants
SELECT * EXCLUDE (object_level) FROM direct_grants WHERE object_level = 'table'
