contact_values AS (
    SELECT dataset_name, batch_id, landed_at, column_name, value,
           coalesce(regexp_full_match(value, $double), false) AS is_double,
           regexp_full_match(value, $plain_number) AS is_plain
    FROM contacts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (account_no, name, age, address, balance, joined_on))
)
