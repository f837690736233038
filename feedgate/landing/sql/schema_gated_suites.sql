WITH $landed_records, $dataset_rules, $dataset_results
SELECT dataset, check_name, column_name,
       if(len(missing) > 0 AND check_name != 'expected_columns', 'skipped', status) AS status,
       if(len(missing) > 0 AND check_name != 'expected_columns', NULL, observed) AS observed,
       if(len(missing) > 0 AND check_name = 'expected_columns', 'Missing columns: ' || array_to_string(missing, ', '), NULL) AS message
FROM results JOIN sources USING (dataset)
