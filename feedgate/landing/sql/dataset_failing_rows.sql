WITH $landed_records, $dataset_rules, headers AS (
    SELECT folder, arg_min(header, file_id) AS header FROM files WHERE header IS NOT NULL GROUP BY folder
), cells AS (
    SELECT dataset, check_name, column_name, file_id, line_no,
           list_resize(fields, len(h.header)) AS field_values, fields[list_position(h.header, column_name)] AS value
    FROM datasets JOIN value_rules USING (dataset) JOIN headers h USING (folder) JOIN files USING (folder) JOIN records USING (file_id)
    WHERE list_position(h.header, column_name) IS NOT NULL
)
SELECT * EXCLUDE (value) FROM cells
WHERE value IS NULL OR (check_name = 'numeric_values' AND NOT regexp_full_match(value, $double))
