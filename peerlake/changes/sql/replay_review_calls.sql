WITH reviews AS MATERIALIZED {{judged_review_calls}},
all_checks AS (
    SELECT id, peer, task, check_date, NULL::BIGINT AS made_by FROM checks
    UNION ALL
    SELECT check_id, checked_peer, task, call_date, seq FROM reviews WHERE result = 'opened'),
all_events AS (
    SELECT id, check_id, state, time_s, NULL::BIGINT AS made_by FROM p2p
    UNION ALL SELECT p2p_id, check_id, state, time_s, seq FROM reviews WHERE p2p_id IS NOT NULL),
matched AS (
    SELECT seq, valid, (
        SELECT check_id FROM all_events e JOIN all_checks c ON c.id = check_id
        WHERE valid AND state = 'Success' AND c.peer = a.checked_peer AND c.task = a.task
          AND (greatest(e.made_by, c.made_by) > seq) IS NOT TRUE
        ORDER BY check_date DESC, time_s DESC, e.id DESC LIMIT 1) AS check_id
    FROM {{autograder_calls}} a),
results AS (
    SELECT seq, result, check_id, p2p_id AS new_id FROM reviews
    UNION ALL
    SELECT seq, if(check_id IS NULL, 'no_successful_review', 'added'), check_id,
           if(check_id IS NULL, NULL,
              (SELECT coalesce(max(id), 0) FROM autograder) + count(check_id) OVER (ORDER BY seq))
    FROM matched WHERE valid)
SELECT seq, coalesce(result, 'invalid') AS result, check_id, new_id
FROM (SELECT DISTINCT seq FROM review_calls) LEFT JOIN results USING (seq)
