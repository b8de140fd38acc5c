-- uses: sized_memberships
SELECT group_ids, count(*) AS support, count(*) / max(largest) AS confidence
FROM (
    SELECT [a.group_id, b.group_id] AS group_ids, greatest(a.size, b.size) AS largest
    FROM sized_memberships a JOIN sized_memberships b USING (principal_type, principal_id)
    WHERE a.group_id < b.group_id
    UNION ALL
    SELECT [a.group_id, b.group_id, c.group_id], greatest(a.size, b.size, c.size)
    FROM sized_memberships a
    JOIN sized_memberships b USING (principal_type, principal_id)
    JOIN sized_memberships c USING (principal_type, principal_id)
    WHERE a.group_id < b.group_id AND b.group_id < c.group_id
)
GROUP BY ALL
HAVING count(*) >= 10
