-- The first record of each endpoint and id, and how often that id was seen.
-- uses: opened_pages
SELECT *, count(*) OVER (PARTITION BY endpoint, id) AS sightings
FROM (
    SELECT endpoint, page_id, place, record, record ->> 'id' AS id
    FROM (SELECT *, unnest(resources) AS record, generate_subscripts(resources, 1) AS place FROM opened_pages)
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY page_id, place) = 1
