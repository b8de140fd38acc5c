-- uses: rollup_after_changes, access_rollup
SELECT 1 AS run_no, * FROM access_rollup UNION ALL SELECT 2, * FROM rollup_after_changes
