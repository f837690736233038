WITH compared AS (
    SELECT c.dataset_name, c.row_id, nullif(c.account_no, '') AS account_no, a.account_id,
           nullif(translate(trim(c.name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS sent,
           nullif(translate(trim(a.name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS known
    FROM contacts c LEFT JOIN accounts a ON a.account_no = c.account_no
)
SELECT dataset_name,
       CASE WHEN account_no IS NULL THEN 'missing_key'
            WHEN account_id IS NULL THEN 'unknown_key'
            WHEN sent IS NULL OR known IS NULL THEN 'name_unchecked'
            WHEN sent != known THEN 'name_differs'
            ELSE 'matched' END AS outcome,
       count(*) AS row_count, count(DISTINCT account_no) AS key_count, min(row_id) AS first_row_id
FROM compared
GROUP BY ALL
