-- with: audited_catalogs = named_catalogs
-- uses: refresh_audit_tables
SELECT * FROM refresh_audit_tables
