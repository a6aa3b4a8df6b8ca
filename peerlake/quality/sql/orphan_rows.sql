WITH links(table_name, column_name, row_id, parent, value) AS (
    SELECT 'checks', 'peer', id, 'peers', peer FROM checks
    UNION ALL SELECT 'checks', 'task', id, 'tasks', task FROM checks
    UNION ALL SELECT 'p2p', 'check_id', id, 'checks', check_id::TEXT FROM p2p
    UNION ALL SELECT 'p2p', 'checking_peer', id, 'peers', checking_peer FROM p2p
    UNION ALL SELECT 'autograder', 'check_id', id, 'checks', check_id::TEXT FROM autograder
    UNION ALL SELECT 'transferred_points', 'checking_peer', id, 'peers', checking_peer
              FROM transferred_points
    UNION ALL SELECT 'transferred_points', 'checked_peer', id, 'peers', checked_peer
              FROM transferred_points
    UNION ALL SELECT 'friends', 'peer1', id, 'peers', peer1 FROM friends
    UNION ALL SELECT 'friends', 'peer2', id, 'peers', peer2 FROM friends
    UNION ALL SELECT 'recommendations', 'peer', id, 'peers', peer FROM recommendations
    UNION ALL SELECT 'recommendations', 'recommended_peer', id, 'peers', recommended_peer
              FROM recommendations
    UNION ALL SELECT 'xp', 'check_id', id, 'checks', check_id::TEXT FROM xp
    UNION ALL SELECT 'time_tracking', 'peer', id, 'peers', peer FROM time_tracking)
SELECT l.table_name, column_name, row_id
FROM links l ANTI JOIN {{stored_keys}} s ON s.table_name = parent AND row_key = value
WHERE value IS NOT NULL
