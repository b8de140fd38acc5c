-- uses: name_matches
SELECT * FROM name_matches WHERE workspace_group IS NULL OR principal_type <> 'group'
