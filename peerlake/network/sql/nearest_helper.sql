WITH RECURSIVE links AS {{mutual_friends}},
found(peer, helper, hops) USING KEY (peer) AS (
    SELECT DISTINCT peer, peer, 0 FROM {{awarded_checks}} WHERE task = 'NET4_rapid_quill'
    UNION ALL
    SELECT friend, min(helper), min(hops) + 1 FROM found JOIN links USING (peer)
    WHERE friend NOT IN (SELECT peer FROM recurring.found) GROUP BY friend)
SELECT nickname AS peer, helper, hops FROM peers LEFT JOIN found ON found.peer = nickname
