SELECT 'account_no' AS column_name, * FROM contacts WHERE coalesce(account_no, '') = ''
UNION ALL SELECT 'name', * FROM contacts WHERE coalesce(name, '') = ''
UNION ALL SELECT 'address', * FROM contacts WHERE coalesce(address, '') = ''
