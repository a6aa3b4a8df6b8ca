SELECT p2p.id AS p2p_id, checking_peer, peer AS checked_peer, check_date
FROM p2p JOIN checks ON checks.id = check_id
WHERE state = 'Start' AND checking_peer <> peer
