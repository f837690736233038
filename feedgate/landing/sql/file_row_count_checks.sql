WITH $landed_records
SELECT file_id, record_count,
       record_count >= 2 AS min_rows_passed,
       if(record_count >= 2, NULL, 'Expected at least 2, but got ' || record_count || ' rows.') AS min_rows_message,
       record_count > 5 AS min_row_count_passed,
       if(record_count > 5, NULL, 'Expected at least 5 rows but found only ' || record_count || ' rows') AS min_row_count_message
FROM files
