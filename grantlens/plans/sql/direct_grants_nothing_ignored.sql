-- with: audited_grants = grants_of_listed_catalogs
-- uses: direct_grants
SELECT * FROM direct_grants
