WITH $contact_values, compared AS (
    SELECT *, nullif(regexp_replace(value, $padding, '', 'g'), '') AS delivered FROM contact_values
)
SELECT dataset_name, column_name, count(*) AS source_rows, count(*) AS feed_rows,
       count(*) FILTER (value IS NOT DISTINCT FROM delivered) AS unchanged,
       count(*) FILTER (value != delivered) AS trimmed,
       count(value) FILTER (delivered IS NULL) AS nulled
FROM compared
GROUP BY ALL
