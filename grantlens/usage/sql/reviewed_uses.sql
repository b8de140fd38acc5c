-- The uses before the review, and whether they lie within its 90 days.
-- uses: table_uses
SELECT principal_name AS principal, table_catalog AS catalog_name, table_schema AS schema_name, table_name,
       action, used_at, used_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS is_recent
FROM table_uses
WHERE used_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
