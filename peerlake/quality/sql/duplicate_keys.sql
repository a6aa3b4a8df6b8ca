SELECT l.table_name, if(v[1] IS NULL, 'null_key', 'duplicate_key') AS rule_name,
       coalesce(v[1], '') AS row_key, count(*) AS line_count,
       bool_or(s.row_key IS NOT NULL) AS already_stored
FROM {{readable_lines}} l
LEFT JOIN {{stored_keys}} s ON s.table_name = l.table_name AND s.row_key = v[1]
WHERE l.table_name NOT IN ('routines', 'parameters')
GROUP BY l.table_name, v[1] HAVING v[1] IS NULL OR line_count > 1 OR already_stored
