WITH batches AS (
    SELECT dataset_name, batch_id, min(landed_at) AS landed_at, count(*) AS row_count,
           list_sort(list([account_no, name, age, address, balance, joined_on])) AS content
    FROM contacts GROUP BY dataset_name, batch_id
)
SELECT dataset_name, batch_id, first(batch_id) OVER same AS original_batch_id, row_count, landed_at
FROM batches
WINDOW same AS (PARTITION BY dataset_name, content ORDER BY landed_at, batch_id)
QUALIFY row_number() OVER same > 1
