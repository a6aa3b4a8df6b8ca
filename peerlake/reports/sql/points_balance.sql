SELECT peer, sum(coalesce(points, 0))::BIGINT AS points_change
FROM (SELECT unnest([checking_peer, checked_peer]) AS peer,
             unnest([points_amount, -points_amount]) AS points
      FROM transferred_points)
GROUP BY peer
ORDER BY points_change DESC, peer
