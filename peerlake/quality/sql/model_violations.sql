SELECT 'tasks' AS table_name, 'single_root' AS rule_name, '*' AS row_key
WHERE (SELECT count(*) FROM tasks WHERE coalesce(parent_task, 'None') = 'None') <> 1
UNION ALL
SELECT 'checks', 'one_p2p_stage', id::TEXT FROM checks c
WHERE (SELECT count(*) FROM p2p WHERE check_id = c.id AND state = 'Start') <> 1
UNION ALL
SELECT log, 'stage_shape', check_id::TEXT
FROM (SELECT 'p2p' AS log, check_id, state FROM p2p
      UNION ALL SELECT 'autograder', check_id, state FROM autograder)
GROUP BY log, check_id
HAVING string_agg(coalesce(state, '?'), ' ' ORDER BY state)
       NOT IN ('Start', 'Start Success', 'Failure Start')
UNION ALL
SELECT DISTINCT 'checks', 'one_open_review', check_id::TEXT FROM {{unfinished_reviews}}
QUALIFY count(*) OVER (PARTITION BY checked_peer, task, checking_peer) > 1
UNION ALL
SELECT DISTINCT 'autograder', 'autograder_after_success', check_id::TEXT FROM autograder
WHERE check_id NOT IN (SELECT check_id FROM p2p WHERE state = 'Success')
UNION ALL
SELECT 'transferred_points', 'ledger_matches', checking_peer || '|' || checked_peer
FROM {{ledger_reconciliation}}
UNION ALL
SELECT 'time_tracking', 'balanced_day', peer || '|' || visit_date FROM {{daily_attendance}}
WHERE entries <> exits
