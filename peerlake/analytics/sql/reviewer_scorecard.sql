SELECT checking_peer, count(*) AS reviews,
       count(*) FILTER (verdict = 'Success') AS passed,
       count(*) FILTER (verdict = 'Failure') AS failed,
       count(*) FILTER (verdict = 'Success' AND check_id IN (
           SELECT check_id FROM autograder WHERE state = 'Failure')) AS overturned,
       median(duration_s) AS median_duration_s
FROM {{first_review_events}} WHERE checking_peer IS NOT NULL GROUP BY checking_peer
