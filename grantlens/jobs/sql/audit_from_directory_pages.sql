-- with: dir_users = ingest_users, dir_service_principals = ingest_service_principals
-- with: dir_groups = ingest_groups, dir_group_members = ingest_group_members
-- uses: read_and_write_access
SELECT * FROM read_and_write_access
