-- uses: first_records
SELECT endpoint, id, record ->> 'displayName' AS display_name, page_id, sightings FROM first_records
