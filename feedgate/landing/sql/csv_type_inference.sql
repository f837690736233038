WITH $landed_records, columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS field_no, unnest(header) AS column_name FROM files
), cells AS (
    SELECT file_id, field_no, fields[field_no] AS value,
           regexp_full_match(value, '[+-]?0*[0-9]{1,38}') AS whole,
           regexp_full_match(left(value, 10), $day) AND try_cast(left(value, 10) AS DATE) IS NOT NULL AS dated
    FROM columns JOIN records USING (file_id)
    WHERE value IS NOT NULL
)
SELECT file_id, field_no, column_name, count(value) AS value_count,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(whole) THEN 'decimal'
            WHEN bool_and(regexp_full_match(value, $double)) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(dated AND length(value) = 10) THEN 'date'
            WHEN bool_and(dated AND regexp_full_match(value[11:], '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM columns LEFT JOIN cells USING (file_id, field_no)
GROUP BY file_id, field_no, column_name
