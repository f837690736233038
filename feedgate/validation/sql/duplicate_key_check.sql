SELECT dataset_name, batch_id, account_no, count(*) AS occurrences, min(row_id) AS first_row_id,
       count(DISTINCT (name, age, address, balance, joined_on)) AS variants,
       if(variants = 1, 'repeat', 'conflict') AS kind
FROM contacts
WHERE account_no != ''
GROUP BY dataset_name, batch_id, account_no
HAVING count(*) > 1
