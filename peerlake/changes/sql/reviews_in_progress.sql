SELECT DISTINCT peer AS checked_peer, task, check_date, check_id, checking_peer
FROM p2p JOIN checks ON checks.id = check_id
WHERE state = 'Start'
  AND check_id NOT IN (SELECT check_id FROM p2p WHERE state IN ('Success', 'Failure'))
