WITH lines AS MATERIALIZED (FROM {{readable_lines}} WHERE table_name = 'checks')
SELECT DISTINCT ON (v[1])
       v[1]::BIGINT AS id, v[2] AS peer, v[3] AS task, v[4]::DATE AS check_date, delivery_id
FROM lines
WHERE list_count(v) = 4 AND v[1] NOT IN (SELECT id::TEXT FROM checks)
  AND v[2] IN (SELECT nickname FROM peers) AND v[3] IN (SELECT title FROM tasks)
ORDER BY v[1], line_id
