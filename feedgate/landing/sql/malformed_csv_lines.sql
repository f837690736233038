WITH $landed_records
SELECT file_id, line_no,
       CASE WHEN regexp_replace(line_text, '^\x{FEFF}', '') = regexp_replace(header_text, '^\x{FEFF}', '') THEN 'repeated_header'
            WHEN regexp_full_match(raw[-1], '(?s)"([^"\\]|\\.)*\\?') THEN 'unclosed_quote'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS problem,
       len(fields)::INTEGER AS field_count, len(header)::INTEGER AS header_count, line_text
FROM files JOIN records USING (file_id)
WHERE problem IS NOT NULL
