WITH RECURSIVE starts AS (
    SELECT peer, block, min(check_date) AS day FROM checks JOIN {{task_blocks}} USING (task)
    GROUP BY ALL),
followed AS (
    SELECT peer, day, block AS path, NULL::TEXT AS prefix, 1 AS block_count FROM starts
    UNION ALL
    SELECT s.peer, s.day, f.path || '>' || s.block, f.path, f.block_count + 1
    FROM followed f JOIN starts s ON s.peer = f.peer AND s.day > f.day),
counted AS (SELECT path, prefix, block_count, count(*) AS peer_count FROM followed GROUP BY ALL)
SELECT c.path, c.block_count, c.peer_count, c.peer_count / p.peer_count AS continued_share
FROM counted c JOIN counted p ON p.path = c.prefix
WHERE c.peer_count >= 5 AND 100 * c.peer_count >= (SELECT count(DISTINCT peer) FROM starts)
