-- uses: group_entries
SELECT e.group_scope, group_id, display_name, count(*) AS entry_count, count(*) - 20 AS dropped_count,
       min(ordinal) FILTER (place > 20) AS first_dropped_ordinal
FROM group_entries e JOIN dir_groups g ON g.id = e.group_id AND g.group_scope = e.group_scope
GROUP BY ALL
HAVING count(*) > 20
