filled AS (
    SELECT file_id, line_no, line_text, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header
    FROM csv_lines
    WHERE file_id IN (SELECT file_id FROM csv_files) AND replace(line_text, ' ', '') != ''
), split AS (
    SELECT *, regexp_extract_all(
        ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
        '(?s),((?:"(?:[^"\\]|\\.?)*"?)?[^,]*)', 1) AS raw
    FROM filled
), parsed AS (
    SELECT *, list_transform(raw, lambda field: nullif(if(
        regexp_full_match(field, '(?s)"([^"\\]|\\.)*("|\\)?'),
        regexp_replace(regexp_extract(field, '(?s)^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g'),
        field), '')) AS fields
    FROM split
), records AS (
    SELECT * FROM parsed WHERE NOT is_header
), files AS (
    SELECT f.*, regexp_extract(path, '(?s)^.*/') AS folder, regexp_extract(path, '[^/]*$') AS file_name,
           h.fields AS header, h.line_text AS header_text,
           (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS record_count
    FROM csv_files f LEFT JOIN parsed h ON h.file_id = f.file_id AND h.is_header
)
