-- uses: name_matches
SELECT * FROM name_matches QUALIFY row_number() OVER (PARTITION BY grantee ORDER BY precedence, principal_id) = 1
