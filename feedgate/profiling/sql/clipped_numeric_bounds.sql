WITH RECURSIVE $contact_values, numbers AS (
    SELECT dataset_name, column_name, try_cast(regexp_replace(value, $padding, '', 'g') AS DOUBLE) AS number
    FROM contact_values
    WHERE column_name IN ('age', 'balance') AND is_double AND isfinite(number)
), steps AS (
    SELECT dataset_name, column_name, count(*) AS value_count, count(*) AS kept_count, 0 AS rounds,
           min(number) AS lower_bound, max(number) AS upper_bound, avg(number) AS kept_mean, stddev_pop(number) AS deviation
    FROM numbers GROUP BY dataset_name, column_name
    UNION ALL
    SELECT dataset_name, column_name, value_count, count(*), rounds + 1, min(number), max(number), avg(number), stddev_pop(number)
    FROM steps JOIN numbers USING (dataset_name, column_name)
    WHERE rounds < 20 AND number BETWEEN lower_bound AND upper_bound
      AND (lower_bound = upper_bound OR abs(number - kept_mean) <= 4.000000000004 * deviation)
    GROUP BY dataset_name, column_name, value_count, rounds, kept_count
    HAVING count(*) < kept_count
)
SELECT * EXCLUDE (deviation) FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY dataset_name, column_name)
