WITH $landed_records, $dataset_rules, judged AS (
    SELECT dataset, file_id, record_count, min_rows, header,
           len(list_filter(list_concat(expected, mandatory_values, numeric_values),
                           lambda name: name IS NOT NULL AND list_position(header, name) IS NULL)) > 0 AS lacks_columns
    FROM datasets JOIN files USING (folder)
), bad AS (
    SELECT dataset, file_id, count(DISTINCT line_no) AS n
    FROM (
        SELECT dataset, file_id, line_no, check_name, fields[list_position(header, column_name)] AS value
        FROM judged JOIN value_rules USING (dataset) JOIN records USING (file_id)
    )
    WHERE value IS NULL OR (check_name = 'numeric_values' AND NOT regexp_full_match(value, $double))
    GROUP BY ALL
)
SELECT dataset, file_id, record_count, if(header IS NULL OR lacks_columns, NULL, coalesce(n, 0)) AS bad_records,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN lacks_columns THEN 'missing_columns'
            WHEN record_count < min_rows THEN 'too_few_rows'
            WHEN n > 0 THEN 'bad_values'
            ELSE 'passed' END AS verdict
FROM judged LEFT JOIN bad USING (dataset, file_id)
