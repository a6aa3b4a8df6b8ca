SELECT checking_peer, checked_peer, count(*) AS points_amount FROM {{point_moves}} GROUP BY ALL
