-- uses: opened_pages
SELECT endpoint, listing_id, count(resources) AS good_pages, count(*) - count(resources) AS bad_pages,
       coalesce(sum(len(resources)), 0)::BIGINT AS record_count,
       list_has_all(
           coalesce(list(start_index) FILTER (resources IS NOT NULL), []),
           list_append(coalesce(list(start_index + len(resources)) FILTER (len(resources) > 0), []), 1)
       ) AS is_complete
FROM opened_pages
GROUP BY ALL
