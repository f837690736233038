datasets AS (
    SELECT dataset_name AS dataset, nullif(s3_path, '') AS folder, min_rows, mandatory_values, numeric_values,
           list_filter(expected_columns, lambda name, i: name IS NOT NULL AND list_position(expected_columns, name) = i) AS expected
    FROM dataset_configs
    WHERE dataset_name IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY dataset_name)
), value_rules AS (
    SELECT DISTINCT * FROM (
        SELECT dataset, 'mandatory_values' AS check_name, unnest(mandatory_values) AS column_name FROM datasets
        UNION ALL
        SELECT dataset, 'numeric_values', unnest(numeric_values) FROM datasets
    ) WHERE column_name IS NOT NULL
)
