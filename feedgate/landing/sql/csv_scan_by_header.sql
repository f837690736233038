WITH $landed_records
SELECT file_id, line_no,
       fields[list_position(header, 'Name')] AS name,
       fields[list_position(header, 'Age')] AS age,
       fields[list_position(header, 'Address')] AS address
FROM files JOIN records USING (file_id)
WHERE list_has_any(header, ['Name', 'Age', 'Address'])
