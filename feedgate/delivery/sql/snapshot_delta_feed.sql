WITH snapshots AS (
    SELECT * FROM (SELECT unnest([DATE '2023-07-31', DATE '2023-08-31']) AS as_of, * FROM contacts)
    WHERE account_no != '' AND landed_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, account_no ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT n.account_no, if(o.row_id IS NULL, 'added', 'changed') AS change_type,
       if(o.row_id IS NULL, NULL, concat_ws(',',
           if(n.name IS DISTINCT FROM o.name, 'name', NULL),
           if(n.age IS DISTINCT FROM o.age, 'age', NULL),
           if(n.address IS DISTINCT FROM o.address, 'address', NULL))) AS changed_columns,
       o.row_id AS old_row_id, n.row_id AS new_row_id, n.name, n.age, n.address
FROM snapshots n LEFT JOIN snapshots o ON o.account_no = n.account_no AND o.as_of = DATE '2023-07-31'
WHERE n.as_of = DATE '2023-08-31' AND changed_columns IS DISTINCT FROM ''
