WITH dates AS (SELECT landed_at::DATE AS day FROM contacts), $window_days
SELECT strftime(closing_day, 'closing_%Y%m%d.csv') AS feed_name, dataset_name, count(*) AS row_count,
       count(DISTINCT batch_id) AS batch_count, min(day) AS first_day, max(day) AS last_day
FROM contacts JOIN window_days ON day = landed_at::DATE
GROUP BY ALL
