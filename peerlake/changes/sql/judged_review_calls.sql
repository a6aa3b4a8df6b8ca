-- The valid peer-review calls. Each key's calls are stepped through one at a time.
WITH RECURSIVE valid AS (
    SELECT *,
           row_number() OVER (PARTITION BY checked_peer, task, checking_peer ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM review_calls)
    WHERE stage = 'p2p' AND checked_peer <> checking_peer AND time_s BETWEEN 0 AND 86399
      AND state IN ('Start', 'Success', 'Failure') AND task IN (SELECT title FROM tasks)
      AND checked_peer IN (SELECT nickname FROM peers)
      AND checking_peer IN (SELECT nickname FROM peers)),
steps(checked_peer, task, checking_peer, turn, is_open, stored_id, opened_by, result) AS (
    SELECT checked_peer, task, checking_peer, 0::BIGINT, count(check_id) > 0, max(check_id),
           NULL::BIGINT, NULL::TEXT
    FROM valid LEFT JOIN {{unfinished_reviews}} USING (checked_peer, task, checking_peer)
    GROUP BY checked_peer, task, checking_peer
    UNION ALL
    SELECT v.checked_peer, v.task, v.checking_peer, v.turn, state = 'Start', stored_id,
           if(state = 'Start' AND NOT is_open, seq, opened_by),
           if(state = 'Start', if(is_open, 'already_open', 'opened'),
              if(is_open, 'closed', 'nothing_open'))
    FROM steps s JOIN valid v
      ON v.checked_peer = s.checked_peer AND v.task = s.task AND v.checking_peer = s.checking_peer
     AND v.turn = s.turn + 1),
judged AS (FROM steps JOIN valid USING (checked_peer, task, checking_peer, turn)),
openings AS (
    SELECT opened_by,
           (SELECT coalesce(max(id), 0) FROM checks) + row_number() OVER (ORDER BY seq) AS new_id
    FROM judged WHERE result = 'opened')
SELECT seq, checked_peer, task, checking_peer, state, call_date, time_s, result,
       if(result IN ('opened', 'closed'), coalesce(new_id, stored_id), NULL) AS check_id,
       if(result IN ('opened', 'closed'),
          (SELECT coalesce(max(id), 0) FROM p2p)
              + count(*) FILTER (result IN ('opened', 'closed')) OVER (ORDER BY seq),
          NULL) AS p2p_id
FROM judged LEFT JOIN openings USING (opened_by)
