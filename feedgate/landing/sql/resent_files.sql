WITH $landed_records, contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS content FROM filled GROUP BY file_id
)
SELECT file_id, first(file_id) OVER same AS original_file_id, record_count,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER same)) // 1000000 AS seconds_later
FROM files JOIN contents USING (file_id)
WHERE record_count > 0
WINDOW same AS (PARTITION BY folder, content ORDER BY landed_at, file_id)
QUALIFY row_number() OVER same > 1
