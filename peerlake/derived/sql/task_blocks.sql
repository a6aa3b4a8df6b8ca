SELECT title AS task, regexp_extract(title, '^[A-Za-z]+') AS block
FROM tasks
WHERE regexp_matches(title, '^[A-Za-z]+[0-9]')
