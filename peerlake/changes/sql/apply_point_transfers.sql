WITH held AS (
    SELECT checking_peer, checked_peer, min(id) AS old_id, sum(points_amount) AS points
    FROM transferred_points GROUP BY ALL),
gained AS (
    SELECT checking_peer, checked_peer, min(p2p_id) AS first_id, count(*) AS points
    FROM {{point_moves}} WHERE check_date >= DATE '2024-12-01' GROUP BY ALL)
SELECT coalesce(old_id, (SELECT coalesce(max(id), 0) FROM transferred_points)
                        + row_number() OVER (PARTITION BY old_id ORDER BY first_id)) AS id,
       checking_peer, checked_peer,
       (coalesce(held.points, 0) + coalesce(gained.points, 0))::BIGINT AS points_amount
FROM held FULL JOIN gained USING (checking_peer, checked_peer)
