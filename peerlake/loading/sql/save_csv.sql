SELECT table_name, array_to_string([
           CASE WHEN x = '' OR regexp_matches(x, '[;"\r\n]')
           THEN '"' || replace(x, '"', '""') || '"'
                ELSE coalesce(x, '')
           END FOR x IN v], ';') AS line_text
FROM {{stored_rows}}
