events AS (
    SELECT DISTINCT * FROM object_events
), last_events AS (
    SELECT *, coalesce(operation IN ('put', 'copy'), false) AS present,
           regexp_extract(path, '(?s)^.*/') AS folder, regexp_extract(path, '[^/]*$') AS file_name
    FROM events
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY happened_at DESC, event_id DESC) = 1
)
