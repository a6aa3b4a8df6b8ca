WITH names AS (
    SELECT nickname FROM peers
    UNION ALL SELECT peer FROM checks
    UNION ALL SELECT checking_peer FROM p2p
    UNION ALL SELECT unnest([checking_peer, checked_peer]) FROM transferred_points
    UNION ALL SELECT unnest([peer1, peer2]) FROM friends
    UNION ALL SELECT unnest([peer, recommended_peer]) FROM recommendations
    UNION ALL SELECT peer FROM time_tracking),
counted AS (SELECT nickname, count(*) AS mentions FROM names WHERE nickname IS NOT NULL GROUP BY 1),
months AS (
    SELECT nickname, strftime(birthday, '%Y-%m') AS month,
           count(*) OVER (PARTITION BY strftime(birthday, '%Y-%m')) >= 5 AS is_common
    FROM peers),
births AS (
    SELECT nickname,
           CASE WHEN is_common THEN month
                WHEN count(*) OVER (PARTITION BY is_common, month[:4]) >= 5 THEN month[:4]
           END AS born
    FROM months),
-- The key, padded to a block and masked in the two ways of HMAC.
pads AS (
    SELECT unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_pad,
           unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_pad
    FROM (SELECT place, ascii(substr('sample-release', place + 1, 1)) AS byte
          FROM range(64) places(place)))
SELECT sha256(outer_pad || unhex(sha256(inner_pad || encode(counted.nickname)))) AS pseudonym,
       births.nickname IS NOT NULL AS in_peers, born, mentions
FROM pads, counted LEFT JOIN births ON births.nickname = counted.nickname
