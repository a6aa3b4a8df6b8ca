SELECT check_id, check_date, checking_peer, start_time_s, duration_s
FROM {{first_review_events}} JOIN checks ON id = check_id
WHERE checking_peer IS NOT NULL AND (verdict IS NULL OR duration_s > 3600)
