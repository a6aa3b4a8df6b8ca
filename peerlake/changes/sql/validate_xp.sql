SELECT id, check_id, xp_amount,
       CASE WHEN title IS NULL THEN 'unknown_check'
            WHEN xp_amount > max_xp THEN 'exceeds_max'
            WHEN outcome <> 'success' THEN 'not_successful'
       END AS reject_reason
FROM xp LEFT JOIN {{check_outcomes}} USING (check_id) LEFT JOIN tasks ON title = task
