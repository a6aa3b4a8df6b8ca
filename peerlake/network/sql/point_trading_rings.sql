WITH RECURSIVE pays AS (
    SELECT checked_peer AS payer, checking_peer AS payee FROM transferred_points
    WHERE checked_peer <> checking_peer GROUP BY ALL HAVING sum(points_amount) >= 4),
reaches(origin, goal) AS (
    SELECT * FROM pays UNION SELECT origin, payee FROM reaches JOIN pays ON payer = goal)
SELECT origin AS peer, min(goal) AS ring, count(*) AS ring_size
FROM (SELECT origin, goal FROM reaches INTERSECT SELECT goal, origin FROM reaches)
GROUP BY origin
