WITH visits AS {{campus_visits}},
shared AS (
    SELECT f.peer AS peer1, friend AS peer2, a.visit_date,
           least(a.entered_s + a.duration_s, b.entered_s + b.duration_s)
               - greatest(a.entered_s, b.entered_s) AS seconds
    FROM {{mutual_friends}} f
    JOIN visits a ON a.peer = f.peer
    JOIN visits b ON b.peer = friend AND b.visit_date = a.visit_date
    WHERE f.peer < friend)
SELECT peer1, peer2, count(DISTINCT visit_date) AS days_together,
       sum(seconds)::BIGINT AS seconds_together
FROM shared WHERE seconds > 0 GROUP BY peer1, peer2
