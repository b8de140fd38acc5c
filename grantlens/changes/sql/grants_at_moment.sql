-- with: valid_changes = changes_until_moment
-- uses: apply_grant_changes
SELECT * FROM apply_grant_changes
