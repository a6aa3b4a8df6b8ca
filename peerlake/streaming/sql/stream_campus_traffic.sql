SELECT opens::DATE AS window_date, epoch(opens::TIME)::INT AS window_start_s,
       count(*) FILTER (state = 1) AS entries, count(*) FILTER (state = 2) AS exits
FROM (SELECT state, time_bucket(INTERVAL 15 MINUTE, visit_date + to_seconds(time_s))
                    - to_minutes(unnest([0, 15, 30, 45])) AS opens
      FROM (SELECT DISTINCT peer, visit_date, time_s, state FROM time_tracking))
GROUP BY opens
