WITH $contact_values
SELECT dataset_name, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS not_null,
       count(*) FILTER (coalesce(value, '') = '') AS mandatory_values,
       count(*) FILTER (NOT is_double) AS numeric_values,
       count(*) FILTER (NOT is_plain) AS is_numeric
FROM contact_values
GROUP BY ALL
