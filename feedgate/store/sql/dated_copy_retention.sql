WITH $last_events, named AS (
    SELECT *, regexp_extract(file_name, '\.[^.]*$') AS extension, left(file_name, length(file_name) - length(extension)) AS stem
    FROM last_events WHERE present
), copies AS (
    SELECT path, folder || left(stem, length(stem) - 9) || extension AS series, size_bytes,
           try_cast(stem[-8:-5] || '-' || stem[-4:-3] || '-' || stem[-2:] AS DATE) AS stamp_date
    FROM named WHERE regexp_matches(stem, '_[0-9]{8}$') AND stem[-8:-5] != '0000'
)
SELECT path, series, stamp_date,
       CASE WHEN stamp_date = max(stamp_date) OVER (PARTITION BY series) THEN 'latest'
            WHEN DATE '2023-08-31' - stamp_date > 30 THEN 'expired' ELSE 'kept' END AS disposition,
       size_bytes
FROM copies WHERE stamp_date IS NOT NULL
