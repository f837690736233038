sources AS (
    SELECT d.*, f.record_count, f.header,
           list_filter(d.expected, lambda name: list_position(f.header, name) IS NULL) AS missing
    FROM datasets d JOIN (
        SELECT folder, sum(record_count)::BIGINT AS record_count,
               coalesce(arg_min(header, file_id) FILTER (header IS NOT NULL), []) AS header
        FROM files GROUP BY folder
    ) f USING (folder)
), broken AS (
    SELECT dataset, check_name, column_name, count(*) AS n
    FROM (
        SELECT v.*, r.fields[list_position(s.header, v.column_name)] AS value
        FROM sources s JOIN value_rules v USING (dataset) JOIN files f USING (folder) JOIN records r USING (file_id)
    )
    WHERE value IS NULL OR (check_name = 'numeric_values' AND NOT regexp_full_match(value, $double))
    GROUP BY ALL
), results AS (
    SELECT dataset, 'min_rows' AS check_name, NULL::VARCHAR AS column_name,
           if(record_count >= min_rows, 'passed', 'failed') AS status, record_count AS observed, min_rows AS expected
    FROM sources WHERE min_rows IS NOT NULL
    UNION ALL
    SELECT dataset, 'expected_columns', NULL, if(len(missing) = 0, 'passed', 'failed'), len(missing), 0
    FROM sources WHERE expected IS NOT NULL
    UNION ALL
    SELECT dataset, check_name, column_name,
           CASE WHEN list_position(header, column_name) IS NULL THEN 'error' WHEN n IS NULL THEN 'passed' ELSE 'failed' END,
           if(list_position(header, column_name) IS NULL, NULL, coalesce(n, 0)), 0
    FROM sources JOIN value_rules USING (dataset) LEFT JOIN broken USING (dataset, check_name, column_name)
)
