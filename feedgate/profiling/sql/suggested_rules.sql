WITH $contact_values, tested AS (
    SELECT dataset_name, column_name, value, landed_at < TIMESTAMP '2023-07-01' AS past,
           unnest(['not_null', 'mandatory_values', 'numeric_values', 'is_numeric']) AS check_name,
           unnest([value IS NULL, coalesce(value, '') = '', NOT is_double, coalesce(NOT is_plain, false)]) AS broken
    FROM contact_values
)
SELECT dataset_name, column_name, check_name,
       count(*) FILTER (past AND broken) / count(*) FILTER (past) AS history_rate,
       count(*) FILTER (NOT past AND broken) / nullif(count(*) FILTER (NOT past), 0) AS later_rate,
       20 * count(*) FILTER (NOT past AND broken) <= nullif(count(*) FILTER (NOT past), 0) AS holds
FROM tested
GROUP BY dataset_name, column_name, check_name
HAVING count(value) FILTER (past) >= 20 AND 20 * count(*) FILTER (past AND broken) <= count(*) FILTER (past)
