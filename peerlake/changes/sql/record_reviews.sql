SELECT seq, coalesce(result, 'invalid') AS result, check_id, p2p_id
FROM (SELECT DISTINCT seq FROM review_calls WHERE stage = 'p2p')
LEFT JOIN {{judged_review_calls}} USING (seq)
