WITH RECURSIVE links AS (
    SELECT title, parent_task FROM tasks
    WHERE parent_task <> 'None' AND parent_task IN (SELECT title FROM tasks)),
climb(task, ancestor, steps) AS (
    SELECT title, parent_task, 1 FROM links
    UNION ALL
    SELECT task, parent_task, steps + 1 FROM climb JOIN links ON title = ancestor
    WHERE steps < (SELECT count(*) FROM tasks))
SELECT task, ancestor, min(steps) AS distance FROM climb GROUP BY task, ancestor
