SELECT peer, visit_date,
       count(*) FILTER (state = 1) AS entries,
       count(*) FILTER (state = 2) AS exits,
       count(*) FILTER (state = 2 AND next_id IS NOT NULL) AS breaks
FROM (SELECT *, lead(id) OVER (PARTITION BY peer, visit_date ORDER BY time_s, id) AS next_id
      FROM time_tracking)
GROUP BY peer, visit_date
