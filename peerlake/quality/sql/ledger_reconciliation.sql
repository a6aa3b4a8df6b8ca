WITH held AS (
    SELECT checking_peer, checked_peer, count(*) AS n, sum(points_amount) AS points
    FROM transferred_points GROUP BY ALL),
due AS (
    SELECT checking_peer, checked_peer, count(*) AS n FROM {{point_moves}}
    WHERE check_date < DATE '2024-12-01' GROUP BY ALL)
SELECT checking_peer, checked_peer, coalesce(held.n, 0) AS ledger_rows,
       coalesce(points, 0)::BIGINT AS ledger_points, coalesce(due.n, 0) AS reviews,
       reviews - ledger_points AS correction
FROM held FULL JOIN due USING (checking_peer, checked_peer)
WHERE correction <> 0
