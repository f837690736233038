WITH $landed_records, $dataset_rules
SELECT dataset, file_id,
       list_filter(expected, lambda name: list_position(header, name) IS NULL) AS missing_columns,
       len(missing_columns) = 0 AS columns_passed,
       coalesce(len(header), 0)::INTEGER AS column_count,
       len(expected)::INTEGER AS expected_count,
       if(column_count = expected_count, NULL,
          'Expected ' || expected_count || ' columns but found ' || column_count || ' columns') AS count_message
FROM datasets JOIN files USING (folder)
WHERE len(expected) > 0
