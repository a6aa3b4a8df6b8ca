SELECT (SELECT coalesce(max(id), 0) FROM p2p) + row_number() OVER (ORDER BY seq) AS id,
       * EXCLUDE (stage)
FROM (SELECT DISTINCT * FROM review_calls WHERE stage = 'p2p')
