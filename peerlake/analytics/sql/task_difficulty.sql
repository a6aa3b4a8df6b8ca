SELECT title AS task, count(check_id) AS attempts, count(DISTINCT peer) AS peer_count,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'failure') AS failures,
       count(*) FILTER (outcome = 'success' AND attempt = 1) AS first_try_passes,
       successes / nullif(successes + failures, 0) AS pass_rate
FROM tasks LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY peer, task ORDER BY check_date, check_id) AS attempt
    FROM {{check_outcomes}}) o ON o.task = title
GROUP BY title
