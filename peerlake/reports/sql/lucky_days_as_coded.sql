WITH numbered AS (
    SELECT check_date, state, count_if(state IS DISTINCT FROM 'Success') OVER (
        PARTITION BY check_date ORDER BY time_s, check_id, state NULLS LAST) AS run
    FROM (SELECT check_id, state, time_s FROM p2p
          UNION SELECT check_id, state, time_s FROM autograder)
    JOIN checks ON checks.id = check_id)
SELECT check_date, max(size) AS longest_run
FROM (SELECT check_date, count(*) AS size FROM numbered WHERE state = 'Success'
      GROUP BY check_date, run)
WHERE size >= 3 GROUP BY check_date ORDER BY check_date
