SELECT id AS check_id, peer, task, check_date,
       (SELECT min(time_s) FROM p2p WHERE check_id = c.id AND state = 'Start') AS start_time_s,
       CASE WHEN id IN (SELECT check_id FROM p2p WHERE state = 'Failure')
              OR id IN (SELECT check_id FROM autograder WHERE state = 'Failure') THEN 'failure'
            WHEN id IN (SELECT check_id FROM p2p WHERE state = 'Success')
             AND (id IN (SELECT check_id FROM autograder WHERE state = 'Success')
                  OR id NOT IN (SELECT check_id FROM autograder)) THEN 'success'
            ELSE 'pending'
       END AS outcome
FROM checks c
