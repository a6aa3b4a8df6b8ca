WITH directed AS (
    SELECT checking_peer, checked_peer, sum(coalesce(points_amount, 0)) AS points
    FROM transferred_points GROUP BY ALL)
SELECT got.checking_peer AS peer1, got.checked_peer AS peer2,
       (got.points - coalesce(paid.points, 0))::BIGINT AS points_amount
FROM directed got
LEFT JOIN directed paid
  ON paid.checking_peer = got.checked_peer AND paid.checked_peer = got.checking_peer
WHERE paid.points IS NULL OR got.checking_peer <= got.checked_peer
