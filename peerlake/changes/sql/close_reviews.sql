SELECT p2p_id AS id, check_id, checking_peer, state, time_s
FROM {{judged_review_calls}} WHERE result = 'closed'
