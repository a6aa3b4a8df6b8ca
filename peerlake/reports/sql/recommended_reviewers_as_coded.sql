SELECT peer1 AS peer, recommended_peer
FROM friends JOIN recommendations r ON r.peer = peer2
WHERE recommended_peer <> peer1 AND peer1 IN (SELECT nickname FROM peers)
GROUP BY peer1, recommended_peer
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY peer1)
