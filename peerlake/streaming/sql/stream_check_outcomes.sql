SELECT check_id, peer, task, outcome FROM {{check_outcomes}}
WHERE check_id IN (SELECT check_id FROM p2p UNION SELECT check_id FROM autograder)
