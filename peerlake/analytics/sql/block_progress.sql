WITH blocks AS {{task_blocks}}
SELECT peer, block,
       count(DISTINCT task) FILTER (xp.id IS NOT NULL) AS tasks_done, tasks_total,
       min(check_date) AS started_on,
       CASE WHEN tasks_done = tasks_total THEN max(check_date) FILTER (xp.id IS NOT NULL) END
           AS completed_on
FROM checks JOIN blocks USING (task)
JOIN (SELECT block, count(*) AS tasks_total FROM blocks GROUP BY block) USING (block)
LEFT JOIN xp ON check_id = checks.id
GROUP BY peer, block, tasks_total
