WITH starts AS (
    SELECT DISTINCT ON (check_id) * FROM p2p WHERE state = 'Start' ORDER BY check_id, id),
verdicts AS (
    SELECT DISTINCT ON (check_id) * FROM p2p WHERE state IN ('Success', 'Failure')
    ORDER BY check_id, id)
SELECT check_id, s.checking_peer, s.time_s AS start_time_s, v.checking_peer AS judged_by,
       v.state AS verdict, (v.time_s - s.time_s + 86400) % 86400 AS duration_s
FROM starts s FULL JOIN verdicts v USING (check_id)
