WITH $landed_records, requests AS (
    SELECT q.*, f.file_id, f.header, f.record_count,
           if(json_valid(validations) AND NOT regexp_matches(validations, ',\s*[\]}]'), validations, 'null')::JSON AS rules
    FROM (SELECT DISTINCT * FROM validation_requests) q LEFT JOIN files f ON f.path = q.s3_path
), members AS (
    SELECT request_id, m.key AS column_name, m.value AS listed
    FROM requests, json_each(rules) m
    WHERE json_type(rules) = 'OBJECT'
    QUALIFY m.id = max(m.id) OVER (PARTITION BY request_id, m.key)
), usable AS (
    SELECT * FROM requests
    WHERE file_id IS NOT NULL AND output_path != '' AND regexp_full_match(expected_count, ' *[+-]?[0-9]+ *')
      AND json_type(rules) = 'OBJECT'
      AND request_id NOT IN (
          SELECT request_id FROM members
          WHERE json_type(listed) != 'ARRAY' OR len(list_filter(json_type(listed, '$$[*]'), lambda t: t != 'VARCHAR')) > 0)
), checks AS (
    SELECT DISTINCT request_id, column_name, unnest(json_extract_string(listed, '$$[*]')) AS check_name FROM members
), measured AS (
    SELECT request_id, column_name, check_name, try_cast(expected_count AS BIGINT) AS wanted,
           CASE WHEN check_name = 'column_count' THEN coalesce(len(header), 0)
                WHEN check_name = 'min_row_count' THEN least(record_count, 6)
                WHEN check_name IN ('not_null', 'is_numeric') AND list_position(header, column_name) IS NOT NULL THEN (
                    SELECT count(*) FROM records r
                    WHERE r.file_id = u.file_id AND if(
                        c.check_name = 'not_null',
                        r.fields[list_position(u.header, c.column_name)] IS NULL,
                        NOT regexp_full_match(r.fields[list_position(u.header, c.column_name)], $plain_number)))
           END AS observed
    FROM usable u JOIN checks c USING (request_id)
)
SELECT request_id, column_name, check_name,
       CASE WHEN observed IS NULL THEN 'error'
            WHEN check_name = 'column_count' THEN if(observed = wanted, 'passed', 'failed')
            WHEN check_name = 'min_row_count' THEN if(observed > 5, 'passed', 'failed')
            ELSE if(observed = 0, 'passed', 'failed') END AS status,
       observed
FROM measured
UNION ALL
SELECT request_id, NULL, NULL, 'error', NULL FROM requests WHERE request_id NOT IN (SELECT request_id FROM usable)
