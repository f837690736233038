WITH $judged_contacts, days AS (
    SELECT dataset_name, landed_at::DATE AS landed_on, count(*) AS row_count, count(*) FILTER (missing_name) AS missing_names,
           count(*) FILTER (bad_age) AS bad_ages, count(*) FILTER (invalid) AS invalid_rows
    FROM judged GROUP BY ALL
)
SELECT *, invalid_rows / row_count AS invalid_rate,
       (SELECT sum(w.invalid_rows) / sum(w.row_count) FROM days w
        WHERE w.dataset_name = d.dataset_name AND w.landed_on BETWEEN d.landed_on - 6 AND d.landed_on) AS week_rate
FROM days d
