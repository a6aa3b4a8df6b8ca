SELECT DISTINCT seq, checked_peer, task,
       (checked_peer IS NOT NULL AND task IS NOT NULL AND time_s BETWEEN 0 AND 86399
        AND state IN ('Start', 'Success', 'Failure')) IS TRUE AS valid
FROM review_calls WHERE stage = 'autograder'
