WITH days AS (SELECT DISTINCT peer, visit_date FROM time_tracking WHERE state = 1),
marked AS (
    SELECT *, (visit_date - lag(visit_date) OVER (PARTITION BY peer ORDER BY visit_date))
                  IS DISTINCT FROM 1 AS begins
    FROM days),
running AS (
    SELECT *, max(visit_date) FILTER (begins) OVER (PARTITION BY peer ORDER BY visit_date) AS since
    FROM marked)
SELECT peer, count(*) AS days_present, max(visit_date - since + 1) AS longest_streak,
       first(since ORDER BY visit_date - since DESC, since) AS streak_start
FROM running GROUP BY peer
