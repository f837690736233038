WITH $landed_records, $dataset_rules, rules AS (
    SELECT * FROM value_rules
    UNION ALL
    SELECT dataset, 'is_numeric', column_name FROM value_rules WHERE check_name = 'numeric_values'
), cells AS (
    SELECT dataset, file_id, check_name, column_name, line_no,
           list_position(header, column_name) AS field_no, fields[field_no] AS value
    FROM datasets JOIN files USING (folder) JOIN rules USING (dataset) LEFT JOIN records USING (file_id)
), typed AS (
    SELECT *, CASE WHEN field_no IS NULL THEN NULL
                   WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{1,38}')) OVER of_column THEN 'integer'
                   WHEN bool_and(regexp_full_match(value, $double)) OVER of_column THEN 'double'
                   ELSE 'other' END AS inferred_type
    FROM cells
    WINDOW of_column AS (PARTITION BY dataset, file_id, check_name, column_name)
)
SELECT dataset, file_id, check_name, column_name, inferred_type,
       if(inferred_type IS NULL, NULL, count(line_no) FILTER (CASE
           WHEN check_name != 'is_numeric' AND value IS NULL THEN true
           WHEN check_name = 'numeric_values' THEN NOT regexp_full_match(value, $double)
           WHEN check_name = 'is_numeric' AND inferred_type = 'other' THEN NOT regexp_full_match(value, $plain_number)
           WHEN check_name = 'is_numeric' AND value IS NOT NULL
               THEN NOT coalesce(isfinite(try_cast(regexp_replace(value, $padding, '', 'g') AS DOUBLE)), false) END)) AS observed,
       CASE WHEN observed IS NULL THEN 'error' WHEN observed = 0 THEN 'passed' ELSE 'failed' END AS status
FROM typed
GROUP BY dataset, file_id, check_name, column_name, inferred_type
