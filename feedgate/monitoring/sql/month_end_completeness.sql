WITH dates AS (SELECT landed_at::DATE AS day FROM contacts), $window_days, whole AS (
    SELECT closing_day FROM window_days GROUP BY closing_day
    HAVING min(day) >= (SELECT min(day) FROM dates) AND max(day) <= (SELECT max(day) FROM dates)
), daily AS (
    SELECT dataset_name, landed_at::DATE AS day, count(*) AS n FROM contacts GROUP BY ALL
)
SELECT dataset_name, closing_day, count(n)::INTEGER AS days_delivered,
       coalesce(list(day ORDER BY day) FILTER (n IS NULL), []) AS missing_days, coalesce(sum(n), 0)::BIGINT AS row_count
FROM (SELECT unnest((SELECT list(DISTINCT dataset_name) FROM contacts)) AS dataset_name, * FROM window_days JOIN whole USING (closing_day))
LEFT JOIN daily USING (dataset_name, day)
GROUP BY ALL
