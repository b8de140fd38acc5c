-- with: dir_users = ingest_users, dir_service_principals = ingest_service_principals, dir_groups = ingest_groups
-- uses: record_values
SELECT * FROM record_values
