WITH RECURSIVE events AS (
    SELECT *, row_number() OVER (ORDER BY happened_at, event_id) AS n FROM (SELECT DISTINCT * FROM object_events)
), parents AS (
    SELECT c.event_id, p.event_id AS parent_id
    FROM (FROM events WHERE operation = 'copy') c ASOF JOIN events p ON p.path = c.source_path AND p.n < c.n
    WHERE p.operation IN ('put', 'copy')
), walk AS (
    SELECT event_id, event_id AS reached, 0 AS hops FROM events WHERE operation = 'copy'
    UNION ALL
    SELECT w.event_id, p.parent_id, hops + 1 FROM walk w JOIN parents p ON p.event_id = w.reached
)
SELECT w.event_id, e.path, reached AS root_event_id, r.path AS root_path, hops, r.operation = 'put' AS traced
FROM walk w JOIN events e USING (event_id) JOIN events r ON r.event_id = reached
WHERE reached NOT IN (SELECT event_id FROM parents)
