judged AS (
    SELECT *, coalesce(name, '') = '' AS missing_name,
           NOT coalesce(regexp_full_match(age, $double), false) AS bad_age,
           missing_name OR bad_age AS invalid
    FROM contacts
)
