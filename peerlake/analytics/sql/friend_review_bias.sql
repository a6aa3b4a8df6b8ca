SELECT task, count(friend) AS friend_reviews, count(*) - count(friend) AS other_reviews,
       avg((verdict = 'Success')::INT) FILTER (friend IS NOT NULL) AS friend_pass_rate,
       avg((verdict = 'Success')::INT) FILTER (friend IS NULL) AS other_pass_rate
FROM {{first_review_events}} JOIN checks c ON c.id = check_id
LEFT JOIN {{mutual_friends}} f ON f.peer = c.peer AND friend = judged_by
WHERE judged_by <> c.peer GROUP BY task
