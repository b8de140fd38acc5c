-- uses: first_records
SELECT split_part(endpoint, '/', 1) AS group_scope, id, record ->> 'displayName' AS display_name,
       len(json_extract(record, '$.members[*]')) AS entry_count, page_id
FROM first_records
WHERE endpoint IN ('account/Groups', 'workspace/Groups')
