WITH wanted AS (SELECT title AS task FROM tasks WHERE starts_with(title, 'N'))
SELECT peer, max(check_date) AS completed_on
FROM {{awarded_checks}} JOIN wanted USING (task)
GROUP BY peer
HAVING list_has_all(list(task), (SELECT list(task) FROM wanted))
