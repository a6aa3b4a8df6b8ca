SELECT DISTINCT ON (peer) peer, visit_date AS last_date, time_s AS last_time_s, state = 1 AS inside
FROM time_tracking ORDER BY peer, visit_date DESC, time_s DESC, id DESC
