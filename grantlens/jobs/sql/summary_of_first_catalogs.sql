-- with: audited_catalogs = first_catalogs
-- uses: refresh_audit_tables
SELECT * FROM refresh_audit_tables
