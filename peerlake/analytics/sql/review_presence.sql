WITH seconds AS (
    SELECT peer, visit_date, time_s, arg_max(state, id) AS state FROM time_tracking GROUP BY ALL),
starts AS (
    SELECT p2p.*, peer, check_date FROM p2p JOIN checks ON checks.id = check_id
    WHERE state = 'Start')
SELECT s.id AS p2p_id, s.check_id, coalesce(a.state = 1, false) AS checked_inside,
       coalesce(b.state = 1, false) AS checking_inside
FROM starts s
ASOF LEFT JOIN seconds a ON a.peer = s.peer AND a.visit_date = s.check_date AND a.time_s <= s.time_s
ASOF LEFT JOIN seconds b
  ON b.peer = s.checking_peer AND b.visit_date = s.check_date AND b.time_s <= s.time_s
