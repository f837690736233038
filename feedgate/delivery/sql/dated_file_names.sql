WITH named AS (
    SELECT file_id, regexp_extract(path, '[^/]*$') AS file_name, replace(file_name, '.csv', '_20230831.csv') AS feed_name,
           regexp_replace(file_name, '(\.[^.]*)?$', '_20230831\1') AS copy_name
    FROM csv_files
)
SELECT *, 's3://archive.invalid/daily/' || copy_name AS copy_path, count(*) OVER (PARTITION BY copy_name) AS same_copy_name
FROM named
