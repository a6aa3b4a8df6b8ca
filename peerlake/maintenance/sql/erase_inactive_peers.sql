WITH recent AS (SELECT * FROM checks WHERE check_date >= DATE '2024-12-01'),
gone AS (
    SELECT nickname FROM peers
    EXCEPT SELECT peer FROM recent
    EXCEPT SELECT checking_peer FROM p2p WHERE check_id IN (SELECT id FROM recent)
    EXCEPT SELECT peer FROM time_tracking WHERE visit_date >= DATE '2024-12-01'),
lost AS (SELECT id FROM checks WHERE peer IN (FROM gone)),
fates(table_name, deleted, named) AS (
    SELECT 'peers', nickname IN (FROM gone), false FROM peers
    UNION ALL SELECT 'tasks', false, false FROM tasks
    UNION ALL SELECT 'checks', peer IN (FROM gone), false FROM checks
    UNION ALL SELECT 'p2p', check_id IN (FROM lost), checking_peer IN (FROM gone) FROM p2p
    UNION ALL SELECT 'autograder', check_id IN (FROM lost), false FROM autograder
    UNION ALL SELECT 'xp', check_id IN (FROM lost), false FROM xp
    UNION ALL SELECT 'time_tracking', peer IN (FROM gone), false FROM time_tracking
    UNION ALL SELECT 'friends', peer1 IN (FROM gone) OR peer2 IN (FROM gone), false FROM friends
    UNION ALL SELECT 'recommendations',
                     (peer IN (FROM gone) OR recommended_peer IN (FROM gone)) IS TRUE, false
              FROM recommendations
    UNION ALL SELECT 'transferred_points',
                     checking_peer IN (FROM gone) AND checked_peer IN (FROM gone),
                     checking_peer IN (FROM gone) OR checked_peer IN (FROM gone)
              FROM transferred_points)
SELECT table_name, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (named AND NOT deleted) AS rows_masked,
       count(*) FILTER (NOT named AND NOT deleted) AS rows_unchanged
FROM {{table_names}} LEFT JOIN fates USING (table_name) GROUP BY table_name
