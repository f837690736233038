WITH $landed_records, headers AS (
    SELECT file_id, folder, list_transform(header, lambda name: coalesce(name, '')) AS names,
           list_transform(names, lambda name: translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS folded
    FROM files WHERE header IS NOT NULL
), usual AS (
    SELECT folder, names, folded FROM headers GROUP BY folder, names, folded
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, min(file_id)) = 1
), compared AS (
    SELECT file_id, folder, list_sort(h.names) = list_sort(u.names) AS reordered, h.folded = u.folded AS respelled,
           list_filter(h.names, lambda name, i: list_position(h.names, name) = i AND NOT list_contains(u.names, name)) AS added,
           list_filter(u.names, lambda name, i: list_position(u.names, name) = i AND NOT list_contains(h.names, name)) AS removed
    FROM headers h JOIN usual u USING (folder)
    WHERE h.names != u.names
)
SELECT file_id, folder,
       CASE WHEN reordered THEN 'reordered' WHEN respelled THEN 'respelled' WHEN len(removed) = 0 THEN 'extended'
            WHEN len(added) = 0 THEN 'reduced' ELSE 'different' END AS drift,
       added, removed
FROM compared
