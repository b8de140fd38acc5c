-- uses: first_records
SELECT id, record ->> 'userName' AS user_name, record ->> 'displayName' AS display_name,
       (record ->> 'active')::BOOLEAN AS active,
       record ->> '$.name.givenName' AS given_name, record ->> '$.name.familyName' AS family_name,
       [address FOR address IN json_extract_string(record, '$.emails[*].value') IF address IS NOT NULL] AS emails,
       page_id
FROM first_records
WHERE endpoint = 'account/Users'
