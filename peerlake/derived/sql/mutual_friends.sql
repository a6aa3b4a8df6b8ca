SELECT peer1 AS peer, peer2 AS friend FROM friends WHERE peer1 <> peer2
UNION SELECT peer2, peer1 FROM friends WHERE peer1 <> peer2
