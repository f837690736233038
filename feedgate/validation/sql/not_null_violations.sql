SELECT 'name' AS column_name, * FROM contacts WHERE name IS NULL
UNION ALL SELECT 'age', * FROM contacts WHERE age IS NULL
UNION ALL SELECT 'updated_at', * FROM contacts WHERE updated_at IS NULL
