WITH $judged_contacts, batches AS (
    SELECT dataset_name, batch_id, min(landed_at) AS at_time, count(*) FILTER (invalid) AS invalid_rows,
           invalid_rows > 0 OR count(*) < 2 AS failed
    FROM judged GROUP BY dataset_name, batch_id
), ordered AS (
    SELECT *, row_number() OVER arrival AS n, lead(at_time) OVER arrival AS next_time
    FROM batches WINDOW arrival AS (PARTITION BY dataset_name ORDER BY at_time, batch_id)
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY dataset_name ORDER BY n) AS run FROM ordered WHERE failed
)
SELECT dataset_name, arg_min(batch_id, n) AS first_batch_id, arg_max(batch_id, n) AS last_batch_id, min(at_time) AS started_at,
       count(*) AS batch_count, sum(invalid_rows)::BIGINT AS invalid_rows, last(next_time ORDER BY n) AS recovered_at
FROM runs
GROUP BY dataset_name, run
HAVING count(*) >= 2
