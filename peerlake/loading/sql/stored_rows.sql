-- Every stored row as a list of texts, with times of day as a clock shows them.
SELECT 'peers' AS table_name, [nickname, birthday::TEXT] AS v FROM peers
UNION ALL SELECT 'tasks', [title, parent_task, max_xp::TEXT] FROM tasks
UNION ALL SELECT 'checks', [id::TEXT, peer, task, check_date::TEXT] FROM checks
UNION ALL SELECT 'p2p', [id::TEXT, check_id::TEXT, checking_peer, state,
                         (TIME '00:00' + to_seconds(time_s))::TEXT] FROM p2p
UNION ALL SELECT 'autograder', [id::TEXT, check_id::TEXT, state,
                                (TIME '00:00' + to_seconds(time_s))::TEXT] FROM autograder
UNION ALL SELECT 'transferred_points', [id::TEXT, checking_peer, checked_peer, points_amount::TEXT]
          FROM transferred_points
UNION ALL SELECT 'friends', [id::TEXT, peer1, peer2] FROM friends
UNION ALL SELECT 'recommendations', [id::TEXT, peer, recommended_peer] FROM recommendations
UNION ALL SELECT 'xp', [id::TEXT, check_id::TEXT, xp_amount::TEXT] FROM xp
UNION ALL SELECT 'time_tracking', [id::TEXT, peer, visit_date::TEXT,
                                   (TIME '00:00' + to_seconds(time_s))::TEXT, state::TEXT]
          FROM time_tracking
