SELECT grantee FROM privilege_changes
