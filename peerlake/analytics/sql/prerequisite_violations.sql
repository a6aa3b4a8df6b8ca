SELECT * FROM (
    SELECT id AS check_id, peer, task, check_date, parent_task,
           (SELECT min(a.check_date) FROM {{awarded_checks}} a
            WHERE a.peer = c.peer AND a.task = parent_task) AS parent_completed_on
    FROM checks c JOIN tasks ON title = task
    WHERE parent_task <> 'None')
WHERE parent_completed_on IS NULL OR parent_completed_on > check_date
