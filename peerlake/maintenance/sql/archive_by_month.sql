WITH logged AS (
    SELECT 'p2p' AS table_name, id, check_id FROM p2p
    UNION ALL SELECT 'autograder', id, check_id FROM autograder
    UNION ALL SELECT 'xp', id, check_id FROM xp),
dated AS (
    SELECT table_name, logged.id, check_date AS day
    FROM logged LEFT JOIN checks ON checks.id = check_id
    UNION ALL SELECT 'checks', id, check_date FROM checks
    UNION ALL SELECT 'time_tracking', id, visit_date FROM time_tracking)
SELECT table_name, coalesce(strftime(day, '%Y-%m'), 'unknown') AS year_month,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM dated GROUP BY ALL
