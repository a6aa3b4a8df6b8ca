-- The foreign keys of delivered lines that the stored tables do not hold.
SELECT line_id, delivery_id, parent, value FROM (
    SELECT *, CASE WHEN column_name LIKE '%peer%' THEN 'peers'
                   WHEN column_name = 'task' THEN 'tasks'
                   WHEN column_name = 'check_id' THEN 'checks'
              END AS parent
    FROM {{csv_fields}})
ANTI JOIN {{stored_keys}} s ON s.table_name = parent AND s.row_key = value
WHERE parent IS NOT NULL AND value IS NOT NULL
