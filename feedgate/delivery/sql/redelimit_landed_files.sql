WITH $landed_records, delivered AS (
    SELECT *, replace(file_name, '.csv', strftime(landed_at, '_%Y%m%d.csv')) AS feed_name FROM files
    QUALIFY row_number() OVER (PARTITION BY feed_name ORDER BY landed_at, file_id) = 1
)
SELECT feed_name, file_id,
       list_transform(range(1, len(header) + 1), lambda i: nullif(regexp_replace(fields[i], $padding, '', 'g'), '')) AS field_values
FROM delivered JOIN records USING (file_id)
