-- uses: audited_grants, resolve_flat
SELECT * FROM audited_grants JOIN resolve_flat ON grantee = grantee_key
