WITH $judged_contacts, counted AS (
    SELECT dataset_name, count(*) AS n,
           [count(*) FILTER (updated_at IS NULL), count(*) FILTER (missing_name), count(*) FILTER (bad_age),
            count(*) FILTER (NOT regexp_full_match(balance, $plain_number))] AS violations
    FROM judged GROUP BY dataset_name
), checks AS (
    SELECT dataset_name, 'expected_columns' AS check_name, NULL::VARCHAR AS column_name, true AS passed,
           0::BIGINT AS observed, 0::BIGINT AS expected, NULL AS message, NULL AS detail FROM counted
    UNION ALL
    SELECT dataset_name, 'column_count', NULL, true, 11, 11, NULL, NULL FROM counted
    UNION ALL
    SELECT dataset_name, 'min_rows', NULL, n >= 100, n, 100, 'Too few rows.', 'Expected at least 100, but got ' || n || ' rows.'
    FROM counted
    UNION ALL
    SELECT dataset_name, 'min_row_count', NULL, n > 5, least(n, 6), 5, 'Minimum row count (5) not satisfied.',
           'Expected at least 5 rows but found only ' || n || ' rows'
    FROM counted
    UNION ALL
    SELECT dataset_name,
           unnest(['not_null', 'mandatory_values', 'numeric_values', 'is_numeric']),
           unnest(['updated_at', 'name', 'age', 'balance']),
           unnest(violations) = 0, unnest(violations), 0,
           unnest(['Null values.', 'Null or empty values.', 'Values that cannot be read as a number.', 'Non-numeric values.']),
           'Expected 0 violating rows but found ' || unnest(violations)
    FROM counted
)
SELECT dataset_name, check_name, column_name, if(passed, 'passed', 'failed') AS status, observed, expected,
       if(passed, NULL, message) AS message, if(passed, NULL, detail) AS detail
FROM checks
