WITH declared AS (
    SELECT table_name, column_name, ordinal_position AS place
    FROM information_schema.columns JOIN {{table_names}} USING (table_name)),
cells AS (
    SELECT table_name, column_name, v IS NOT NULL AS present, v[place] AS original,
           if(column_name = 'parent_task', nullif(v[place], 'None'), v[place]) AS value
    FROM declared LEFT JOIN {{stored_rows}} USING (table_name))
SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (value IS DISTINCT FROM original) AS changed
FROM cells GROUP BY table_name, column_name
