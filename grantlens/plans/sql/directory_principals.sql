-- uses: directory_records
SELECT * EXCLUDE (active) FROM directory_records WHERE principal IS NOT NULL
