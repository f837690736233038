WITH $last_events, folders AS (
    SELECT folder,
           max(happened_at) FILTER (present AND file_name = 'feed.csv') AS delivered_at,
           bool_or(file_name = 'feed.csv' AND operation = 'copy' AND regexp_extract(source_path, '[^/]*$') = '_SUCCESS') AS marker,
           count(*) FILTER (present AND file_name NOT IN ('feed.csv', '_SUCCESS')) AS leftover_count,
           coalesce(sum(size_bytes) FILTER (present AND file_name NOT IN ('feed.csv', '_SUCCESS')), 0)::BIGINT AS leftover_bytes
    FROM last_events
    WHERE starts_with(path, 's3://outbound.invalid/feeds/')
    GROUP BY folder
)
SELECT folder,
       CASE WHEN delivered_at IS NULL THEN 'missing' WHEN marker THEN 'marker_copied'
            WHEN leftover_count > 0 THEN 'leftovers' ELSE 'ok' END AS status,
       delivered_at, leftover_count, leftover_bytes
FROM folders
