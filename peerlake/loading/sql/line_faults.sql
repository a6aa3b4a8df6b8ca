-- Every data line of a table file with its first fault, leaving foreign keys aside.
SELECT l.line_id, l.delivery_id, t.table_name, v,
       CASE WHEN v IS NULL THEN 'unreadable'
            WHEN v[1] IS NULL OR l.line_id IN (SELECT line_id FROM {{missing_values}})
            THEN 'missing_value'
            WHEN l.line_id IN (SELECT line_id FROM {{domain_violations}}) THEN 'bad_value'
            WHEN s.row_key IS NOT NULL
              OR l.line_id > min(l.line_id) OVER (PARTITION BY t.table_name, v[1])
            THEN 'duplicate_key'
       END AS fault
FROM csv_lines l JOIN {{table_names}} t ON file_name = t.table_name || '.csv'
LEFT JOIN {{readable_lines}} r ON r.line_id = l.line_id
LEFT JOIN {{stored_keys}} s ON s.table_name = t.table_name AND s.row_key = v[1]
WHERE line_no <> 1
