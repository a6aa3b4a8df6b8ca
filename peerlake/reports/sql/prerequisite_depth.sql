WITH RECURSIVE climb(task, above, steps) AS (
    SELECT title, parent_task, 0 FROM tasks
    UNION ALL
    SELECT task, parent_task, steps + 1 FROM climb JOIN tasks ON title = nullif(above, 'None')
    WHERE steps < (SELECT count(*) FROM tasks))
SELECT task, steps AS preceding_tasks FROM climb WHERE coalesce(above, 'None') = 'None'
