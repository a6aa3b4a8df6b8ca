WITH parameters AS (
    SELECT v FROM {{readable_lines}} WHERE table_name = 'parameters' AND v[2] IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY v[1], v[2]))
SELECT specific_name, routine_name,
       routine_name || '('
           || string_agg(coalesce(v[3] || ' ' || v[5], v[3], v[5], ''), ', ' ORDER BY v[2]::INT)
           || ')' AS signature
FROM {{catalog_routines}} JOIN parameters ON v[1] = specific_name
WHERE routine_schema = 'public' AND routine_type = 'FUNCTION' AND returns_set = 'f' AND v[4] = 'IN'
GROUP BY specific_name, routine_name
