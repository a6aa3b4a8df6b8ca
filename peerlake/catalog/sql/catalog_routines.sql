SELECT v[1] AS specific_name, v[2] AS routine_schema, v[3] AS routine_name, v[4] AS routine_type,
       v[5] AS returns_set, v[6] AS definition
FROM {{readable_lines}} WHERE table_name = 'routines' AND v[1] IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY v[1])
