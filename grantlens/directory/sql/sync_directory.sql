-- uses: listed_record_values, record_values
SELECT l.*,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN l.record_name IS DISTINCT FROM s.record_name OR l.display_name IS DISTINCT FROM s.display_name
                 OR l.active IS DISTINCT FROM s.active THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM listed_record_values l LEFT JOIN record_values s USING (record_type, record_scope, id)
UNION ALL
SELECT *, 'unlisted' FROM record_values ANTI JOIN listed_record_values USING (record_type, record_scope, id)
