WITH $judged_contacts, explained AS (
    SELECT *, nullif(concat_ws(',',
        if(missing_name, 'name_mandatory_values', NULL),
        if(bad_age, 'age_numeric_values', NULL),
        if(NOT regexp_full_match(balance, $plain_number), 'balance_is_numeric', NULL)), '') AS reasons
    FROM judged
)
SELECT row_id, if(reasons IS NULL, 'accepted', 'quarantine') AS destination, reasons, name, age, balance FROM explained
