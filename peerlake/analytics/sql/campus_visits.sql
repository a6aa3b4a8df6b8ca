SELECT id AS entry_id, lead(id) OVER day AS exit_id, peer, visit_date, time_s AS entered_s,
       lead(time_s) OVER day - time_s AS duration_s
FROM time_tracking
WINDOW day AS (PARTITION BY peer, visit_date ORDER BY time_s, id)
QUALIFY state = 1 AND lead(state) OVER day = 2
