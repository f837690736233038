WITH $judged_contacts, batches AS (
    SELECT dataset_name, batch_id, count(*) AS row_count, count(*) FILTER (missing_name) AS missing_names,
           count(*) FILTER (bad_age) AS bad_ages, row_count >= 2 AND missing_names + bad_ages = 0 AS sound
    FROM judged GROUP BY dataset_name, batch_id
)
SELECT * EXCLUDE (sound), if(sound, 'delivered', 'held') AS status, if(sound, dataset_name || '_20230831.csv', NULL) AS feed_name,
       if(sound, row_count, 0) AS delivered_rows
FROM batches
