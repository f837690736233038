WITH $landed_records, entries AS (
    SELECT *, list_distinct(list_concat(expected_columns, mandatory_values, numeric_values)) AS mentioned,
           CASE WHEN dataset_name IS NULL THEN 'no_name'
                WHEN entry_no > min(entry_no) OVER (PARTITION BY dataset_name) THEN 'shadowed'
                WHEN coalesce(s3_path, '') = '' THEN 'no_path'
                WHEN s3_path NOT IN (SELECT folder FROM files) THEN 'no_files'
                WHEN min_rows IS NULL AND coalesce(len(mentioned), 0) = 0 THEN 'no_rules' END AS finding
    FROM dataset_configs
), names AS (
    SELECT *, unnest(mentioned) AS column_name FROM entries WHERE finding IS NULL
)
SELECT entry_no, finding, NULL::VARCHAR AS column_name FROM entries WHERE finding IS NOT NULL
UNION ALL
SELECT entry_no, 'never_delivered', column_name FROM names
WHERE NOT EXISTS (FROM files WHERE folder = s3_path AND list_contains(header, column_name))
UNION ALL
SELECT entry_no, 'ungated', column_name FROM names WHERE list_position(expected_columns, column_name) IS NULL
