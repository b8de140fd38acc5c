-- uses: sized_memberships
SELECT *, shared_count / union_count AS similarity
FROM (
    SELECT a.group_id AS group_id_a, b.group_id AS group_id_b, count(*) AS shared_count,
           max(a.size + b.size) - count(*) AS union_count
    FROM sized_memberships a JOIN sized_memberships b USING (principal_type, principal_id)
    WHERE a.group_id < b.group_id
    GROUP BY ALL
)
WHERE 5 * shared_count >= 4 * union_count
