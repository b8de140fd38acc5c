-- uses: valid_changes
SELECT * FROM valid_changes WHERE changed_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00'
