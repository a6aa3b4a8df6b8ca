WITH reviews AS (
    SELECT *, 86400 * (check_date - DATE '1970-01-01') + start_time_s AS began
    FROM {{first_review_events}} JOIN checks ON id = check_id)
SELECT a.check_id, a.checking_peer, a.check_date, a.start_time_s, a.duration_s,
       count(*) AS other_reviews
FROM reviews a JOIN reviews b ON a.checking_peer = b.checking_peer AND a.check_id <> b.check_id
WHERE greatest(a.began, b.began) < a.began + a.duration_s
  AND greatest(a.began, b.began) < b.began + b.duration_s
GROUP BY ALL
