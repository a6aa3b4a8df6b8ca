WITH known AS (SELECT nickname FROM peers),
sound_checks AS (FROM checks WHERE peer IN (FROM known) AND task IN (SELECT title FROM tasks)),
sound AS (SELECT id FROM sound_checks),
orphans AS (
    SELECT table_name, row_id FROM {{orphan_rows}}
    UNION SELECT 'p2p', id FROM p2p WHERE check_id NOT IN (FROM sound)
    UNION SELECT 'autograder', id FROM autograder WHERE check_id NOT IN (FROM sound)
    UNION SELECT 'xp', id FROM xp WHERE check_id NOT IN (FROM sound)),
faulty AS (
    SELECT *, 'orphan' AS reason FROM orphans
    UNION ALL
    SELECT table_name, row_id, 'repeat' FROM {{repeated_events}}
    ANTI JOIN orphans USING (table_name, row_id)),
left_of_p2p AS (FROM p2p ANTI JOIN faulty ON table_name = 'p2p' AND row_id = id),
left_of_runs AS (FROM autograder ANTI JOIN faulty ON table_name = 'autograder' AND row_id = id),
left_of_xp AS (FROM xp ANTI JOIN faulty ON table_name = 'xp' AND row_id = id),
left_of_ledger AS (
    FROM transferred_points ANTI JOIN faulty ON table_name = 'transferred_points' AND row_id = id)
FROM faulty
UNION ALL (
    WITH p2p AS (FROM left_of_p2p), autograder AS (FROM left_of_runs), xp AS (FROM left_of_xp)
    SELECT 'xp', id, reject_reason FROM {{validate_xp}} WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT 'transferred_points', id, 'ledger_mismatch'
    FROM left_of_ledger SEMI JOIN {{ledger_reconciliation}} USING (checking_peer, checked_peer))
