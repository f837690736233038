SELECT 'min_row_count' AS check_name, NULL::VARCHAR AS column_name, least(count(*), 6) AS observed, count(*) <= 5 AS failed
FROM contacts
UNION ALL
SELECT check_name, column_name, failed::BIGINT, failed
FROM (
    SELECT 'not_null' AS check_name, 'row_id' AS column_name, EXISTS (FROM contacts WHERE row_id IS NULL) AS failed
    UNION ALL SELECT 'not_null', 'name', EXISTS (FROM contacts WHERE name IS NULL)
    UNION ALL SELECT 'mandatory_values', 'dataset_name', EXISTS (FROM contacts WHERE coalesce(dataset_name, '') = '')
    UNION ALL SELECT 'is_numeric', 'age', EXISTS (FROM contacts WHERE NOT regexp_full_match(age, $plain_number))
)
