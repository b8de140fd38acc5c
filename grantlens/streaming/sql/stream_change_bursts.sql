-- uses: valid_changes
WITH paused AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (PARTITION BY actor ORDER BY changed_at) AS pause
    FROM valid_changes
    WHERE actor IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY actor ORDER BY changed_at) AS sitting
    FROM paused
)
SELECT actor, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS change_count,
       count(*) FILTER (change_type = 'REVOKE') AS revoke_count
FROM numbered
GROUP BY actor, sitting
HAVING count(*) >= 20
