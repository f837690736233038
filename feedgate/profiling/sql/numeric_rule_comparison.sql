WITH $contact_values
SELECT column_name, value AS raw_value, if(value IS NULL, 'numeric_values', 'is_numeric') AS failing_rule,
       count(*) AS occurrences, count(DISTINCT dataset_name) AS dataset_count
FROM contact_values
WHERE column_name IN ('age', 'balance') AND (value IS NULL OR (is_double AND NOT is_plain))
GROUP BY column_name, value
