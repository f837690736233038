WITH $landed_records, $dataset_rules, $dataset_results
SELECT * FROM results
UNION ALL
SELECT dataset, 'source', NULL, 'error', NULL, NULL FROM datasets WHERE dataset NOT IN (SELECT dataset FROM sources)
