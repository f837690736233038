WITH named AS (
    SELECT *, regexp_replace(regexp_extract(path, '[^/]*$'), '(\.[^.]*)?$', strftime(landed_at, '_%Y%m%d') || '\1') AS copy_name
    FROM csv_files
    QUALIFY row_number() OVER (PARTITION BY copy_name ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT copy_name, file_id, count(line_no) AS line_count,
       sha256(coalesce(string_agg(line_text || chr(10), '' ORDER BY line_no), '')) AS content_sha256
FROM named LEFT JOIN csv_lines USING (file_id)
GROUP BY copy_name, file_id
