SELECT nickname AS peer,
       (SELECT count(*) FROM checks c WHERE c.peer = nickname) AS check_count,
       (SELECT count(DISTINCT task) FROM {{awarded_checks}} c WHERE c.peer = nickname)
           AS tasks_completed,
       (SELECT coalesce(sum(xp), 0)::BIGINT FROM {{completed_tasks}} c WHERE c.peer = nickname)
           AS xp_total,
       (SELECT count(DISTINCT check_id) FROM p2p WHERE checking_peer = nickname AND state = 'Start')
           AS reviews_given,
       coalesce((SELECT b.points_change FROM {{points_balance}} b WHERE b.peer = nickname), 0)
           AS points_change,
       (SELECT count(*) FROM {{mutual_friends}} f WHERE f.peer = nickname) AS friend_count,
       (SELECT count(DISTINCT visit_date) FROM time_tracking t
        WHERE t.peer = nickname AND state = 1) AS days_on_campus,
       (SELECT max(visit_date) FROM time_tracking t WHERE t.peer = nickname AND state = 1)
           AS last_visit
FROM peers
