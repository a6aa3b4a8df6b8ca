WITH RECURSIVE links AS {{mutual_friends}},
names AS (SELECT nickname FROM peers UNION SELECT unnest([peer1, peer2]) FROM friends),
circles(peer, circle) USING KEY (peer) AS (
    SELECT nickname, nickname FROM names
    UNION ALL
    SELECT friend, min(news.circle)
    FROM circles news JOIN links ON links.peer = news.peer
    JOIN recurring.circles known ON known.peer = friend
    WHERE news.circle < known.circle GROUP BY friend)
SELECT *, count(*) OVER (PARTITION BY circle) AS circle_size FROM circles
