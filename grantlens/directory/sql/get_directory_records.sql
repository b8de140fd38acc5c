-- uses: ingest_users, ingest_service_principals, ingest_groups
SELECT request_no, id, page_id IS NOT NULL AS found, record_name, display_name, active, given_name,
       NULL::VARCHAR AS family_name, emails, entry_count
FROM (
    SELECT 1 AS request_no, id, page_id, user_name AS record_name, given_name, emails
    FROM (SELECT id FROM dir_users) LEFT JOIN ingest_users USING (id)
    UNION ALL BY NAME
    SELECT 2 AS request_no, id, page_id, user_name AS record_name, display_name, active
    FROM (SELECT id FROM dir_users) LEFT JOIN ingest_users USING (id)
    UNION ALL BY NAME
    SELECT 3 AS request_no, id, page_id, application_id AS record_name, display_name, active
    FROM (SELECT id FROM dir_service_principals) LEFT JOIN ingest_service_principals USING (id)
    UNION ALL BY NAME
    SELECT 4 AS request_no, id, page_id, display_name AS record_name, display_name, entry_count
    FROM (SELECT id, group_scope FROM dir_groups) LEFT JOIN ingest_groups USING (id, group_scope)
    WHERE group_scope = 'account'
)
