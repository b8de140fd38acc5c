-- uses: first_records
SELECT split_part(endpoint, '/', 1) AS group_scope, id AS group_id, place - 1 AS ordinal,
       member ->> '$."$ref"' AS member_ref, member ->> 'value' AS member_value
FROM (
    SELECT endpoint, id, unnest(members) AS member, generate_subscripts(members, 1) AS place
    FROM (SELECT *, json_extract(record, '$.members[*]') AS members FROM first_records)
    WHERE endpoint IN ('account/Groups', 'workspace/Groups')
)
