WITH links AS {{mutual_friends}},
closed AS (
    SELECT a.peer, count(*) AS found
    FROM links a JOIN links b ON b.peer = a.friend AND a.friend < b.friend
    JOIN links c ON c.peer = b.friend AND c.friend = a.peer
    GROUP BY a.peer)
SELECT peer, count(*) AS friend_count, coalesce(any_value(found), 0) AS triangles,
       coalesce(2 * triangles / nullif(friend_count * (friend_count - 1), 0), 0) AS clustering
FROM links LEFT JOIN closed USING (peer) GROUP BY peer
