WITH $contact_values
SELECT dataset_name, column_name,
       (row_number() OVER (PARTITION BY dataset_name, column_name ORDER BY count(*) DESC, value NULLS FIRST))::INTEGER AS place,
       value AS bad_value, count(*) AS occurrences, count(DISTINCT batch_id) AS batch_count
FROM contact_values
WHERE column_name IN ('age', 'balance') AND NOT is_double
GROUP BY dataset_name, column_name, value
QUALIFY place <= 5
