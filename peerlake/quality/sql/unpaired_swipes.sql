SELECT id, peer, visit_date, time_s, if(state = 1, 'exit', 'entry') AS missing
FROM time_tracking
WHERE id NOT IN (SELECT unnest([entry_id, exit_id]) FROM {{campus_visits}})
