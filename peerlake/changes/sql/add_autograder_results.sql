WITH matched AS (
    SELECT seq, valid, (
        SELECT check_id FROM p2p JOIN checks c ON c.id = check_id
        WHERE valid AND state = 'Success' AND c.peer = a.checked_peer AND c.task = a.task
        ORDER BY check_date DESC, time_s DESC, p2p.id DESC LIMIT 1) AS check_id
    FROM {{autograder_calls}} a)
SELECT seq, if(valid, if(check_id IS NULL, 'no_successful_review', 'added'), 'invalid') AS result,
       check_id,
       if(check_id IS NULL, NULL,
          (SELECT coalesce(max(id), 0) FROM autograder) + count(check_id) OVER (ORDER BY seq))
           AS autograder_id
FROM matched
