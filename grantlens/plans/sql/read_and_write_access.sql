-- uses: table_read_access, table_write_access
SELECT * FROM table_read_access UNION ALL SELECT * FROM table_write_access
