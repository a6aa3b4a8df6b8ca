WITH done AS (SELECT peer, task, min(check_date) AS day FROM {{awarded_checks}} GROUP BY ALL),
waits AS (
    SELECT title AS task, own.day IS NOT NULL AS ended,
           (coalesce(own.day, (SELECT max(check_date) FROM checks)) - parent.day)::INT AS length
    FROM tasks JOIN done parent ON parent.task = parent_task AND parent_task <> 'None'
    LEFT JOIN done own ON own.task = title AND own.peer = parent.peer),
steps AS (
    SELECT task, days, count(*) FILTER (length >= days) AS at_risk,
           count(*) FILTER (ended AND length = days) AS completed
    FROM (SELECT DISTINCT task, length AS days FROM waits WHERE ended AND length >= 0)
    JOIN waits USING (task) GROUP BY ALL)
SELECT *, 1 - product(1 - completed / at_risk) OVER (PARTITION BY task ORDER BY days)
          AS completed_share
FROM steps
