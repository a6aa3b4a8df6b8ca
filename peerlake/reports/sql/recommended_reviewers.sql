SELECT f.peer, recommended_peer
FROM {{mutual_friends}} f JOIN recommendations r ON r.peer = friend
WHERE recommended_peer <> f.peer
GROUP BY f.peer, recommended_peer
QUALIFY count(DISTINCT friend) = max(count(DISTINCT friend)) OVER (PARTITION BY f.peer)
