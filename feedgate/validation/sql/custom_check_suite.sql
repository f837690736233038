WITH typed AS (
    SELECT dataset_name, name, joined_on,
           if(regexp_full_match(balance, $double), try_cast(regexp_replace(balance, $padding, '', 'g') AS DOUBLE), NULL) AS amount,
           if(regexp_full_match(age, $double), try_cast(regexp_replace(age, $padding, '', 'g') AS DOUBLE), NULL) AS years
    FROM contacts
), counted AS (
    SELECT dataset_name, 'non_negative' AS check_name, 'balance' AS column_name,
           count(*) FILTER (amount < 0) AS observed, 'Negative values.' AS message FROM typed GROUP BY 1
    UNION ALL
    SELECT dataset_name, 'plausible_age', 'age', count(*) FILTER (isnan(years) OR years < 0 OR years > 120), 'Implausible ages.'
    FROM typed GROUP BY 1
    UNION ALL
    SELECT dataset_name, 'iso_date', 'joined_on',
           count(joined_on) FILTER (NOT regexp_full_match(joined_on, $day) OR try_cast(joined_on AS DATE) IS NULL), 'Invalid dates.'
    FROM typed GROUP BY 1
    UNION ALL
    SELECT dataset_name, 'not_null', 'name', count(*) FILTER (name IS NULL), 'Null values.' FROM typed GROUP BY 1
)
SELECT dataset_name, check_name, column_name, observed, if(observed = 0, 'passed', 'failed') AS status,
       if(observed = 0, NULL, message) AS message
FROM counted
