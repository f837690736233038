WITH $landed_records, $dataset_rules, delivered AS (
    SELECT folder, column_name, count(*) AS file_count, sum(record_count)::BIGINT AS record_count
    FROM (SELECT folder, record_count, unnest(list_distinct(header)) AS column_name FROM files)
    GROUP BY ALL
)
SELECT c.*,
       CASE WHEN NOT EXISTS (FROM datasets d WHERE d.folder = c.folder) THEN 'no_dataset'
            WHEN EXISTS (FROM datasets d JOIN value_rules v USING (dataset)
                         WHERE d.folder = c.folder AND v.column_name = c.column_name) THEN 'values'
            WHEN EXISTS (FROM datasets d WHERE d.folder = c.folder AND list_contains(d.expected, c.column_name)) THEN 'presence'
            ELSE 'none' END AS coverage
FROM delivered c
