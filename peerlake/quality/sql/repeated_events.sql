SELECT * FROM (
    SELECT 'p2p' AS table_name, id AS row_id,
           min(id) OVER (PARTITION BY check_id, checking_peer, state, time_s) AS first_id
    FROM p2p
    UNION ALL
    SELECT 'autograder', id, min(id) OVER (PARTITION BY check_id, state, time_s) FROM autograder
    UNION ALL
    SELECT 'xp', id, min(id) OVER (PARTITION BY check_id, xp_amount) FROM xp
    UNION ALL
    SELECT 'time_tracking', id, min(id) OVER (PARTITION BY peer, visit_date, time_s, state)
    FROM time_tracking)
WHERE row_id <> first_id
