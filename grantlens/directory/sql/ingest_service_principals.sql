-- uses: first_records
SELECT id, record ->> 'applicationId' AS application_id, record ->> 'displayName' AS display_name,
       (record ->> 'active')::BOOLEAN AS active, page_id
FROM first_records
WHERE endpoint = 'account/ServicePrincipals'
