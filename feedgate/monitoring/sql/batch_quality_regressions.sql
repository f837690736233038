WITH $judged_contacts, batches AS (
    SELECT dataset_name, batch_id, min(landed_at) AS at_time, count(*) AS row_count, count(*) FILTER (invalid) AS invalid_rows
    FROM judged GROUP BY ALL
), compared AS (
    SELECT *, sum(row_count) OVER history AS past_rows, sum(invalid_rows) OVER history AS past_invalid,
           median(row_count::DOUBLE) OVER history AS usual_rows
    FROM batches
    WINDOW history AS (PARTITION BY dataset_name ORDER BY at_time, batch_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT dataset_name, batch_id, row_count, invalid_rows / row_count AS invalid_rate, past_invalid / past_rows AS usual_rate, usual_rows,
       coalesce(10 * (invalid_rows * past_rows - past_invalid * row_count) > row_count * past_rows, false) AS rate_jump,
       coalesce(row_count < usual_rows / 4, false) AS size_drop
FROM compared
