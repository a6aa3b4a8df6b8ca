WITH done AS (SELECT peer, task, min(check_date) AS done_on FROM {{awarded_checks}} GROUP BY ALL),
curriculum AS (SELECT nickname, unnest((SELECT list(title) FROM tasks)) AS title FROM peers)
SELECT nickname AS peer, title AS task, parent.done_on AS unlocked_on,
       (SELECT count(*) FROM checks c WHERE c.peer = nickname AND c.task = title) AS attempts
FROM curriculum JOIN tasks USING (title)
LEFT JOIN done parent ON parent.peer = nickname AND parent.task = nullif(parent_task, 'None')
LEFT JOIN done own ON own.peer = nickname AND own.task = title
WHERE own.done_on IS NULL AND (coalesce(parent_task, 'None') = 'None' OR parent.done_on IS NOT NULL)
