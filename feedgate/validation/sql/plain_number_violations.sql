SELECT 'age' AS column_name, * FROM contacts WHERE NOT regexp_full_match(age, $plain_number)
UNION ALL SELECT 'balance', * FROM contacts WHERE NOT regexp_full_match(balance, $plain_number)
