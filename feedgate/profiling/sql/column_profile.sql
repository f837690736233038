WITH $contact_values, typed AS (
    SELECT *, if(is_double, try_cast(regexp_replace(value, $padding, '', 'g') AS DOUBLE), NULL) AS number FROM contact_values
)
SELECT dataset_name, column_name,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (regexp_full_match(value, ' +')) AS blank_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       count(*) FILTER (isfinite(number)) AS finite_count,
       min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number
FROM typed
GROUP BY ALL
