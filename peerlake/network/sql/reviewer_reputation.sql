WITH RECURSIVE links AS (
    SELECT peer, recommended_peer, count(*) OVER (PARTITION BY peer) AS fan_out
    FROM (SELECT DISTINCT peer, recommended_peer FROM recommendations)
    WHERE peer <> recommended_peer
      AND peer IN (SELECT nickname FROM peers)
      AND recommended_peer IN (SELECT nickname FROM peers)),
scores(peer, score, step) AS (
    SELECT nickname, 1 / count(*) OVER (), 0 FROM peers
    UNION ALL
    SELECT s.peer,
           (0.15 + 0.85 * sum(if(s.peer IN (SELECT peer FROM links), 0, score)) OVER ())
               / count(*) OVER () + 0.85 * coalesce(received, 0),
           step + 1
    FROM scores s LEFT JOIN (
        SELECT recommended_peer, sum(score / fan_out) AS received
        FROM scores JOIN links USING (peer) GROUP BY ALL) ON recommended_peer = s.peer
    WHERE step < 20)
SELECT peer, score FROM scores WHERE step = 20
