SELECT 'peers' AS table_name, nickname AS row_key FROM peers
UNION ALL SELECT 'tasks', title FROM tasks
UNION ALL SELECT 'checks', id::TEXT FROM checks
UNION ALL SELECT 'p2p', id::TEXT FROM p2p
UNION ALL SELECT 'autograder', id::TEXT FROM autograder
UNION ALL SELECT 'transferred_points', id::TEXT FROM transferred_points
UNION ALL SELECT 'friends', id::TEXT FROM friends
UNION ALL SELECT 'recommendations', id::TEXT FROM recommendations
UNION ALL SELECT 'xp', id::TEXT FROM xp
UNION ALL SELECT 'time_tracking', id::TEXT FROM time_tracking
