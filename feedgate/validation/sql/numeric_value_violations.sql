SELECT 'age' AS column_name, * FROM contacts WHERE age IS NULL OR NOT regexp_full_match(age, $double)
UNION ALL SELECT 'balance', * FROM contacts WHERE balance IS NULL OR NOT regexp_full_match(balance, $double)
