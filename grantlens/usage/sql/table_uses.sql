SELECT DISTINCT *
FROM table_access_log
WHERE outcome = 'OK' AND action IN ('READ', 'WRITE') AND principal_name IS NOT NULL AND table_schema IS NOT NULL
