SELECT peer, sum(xp)::BIGINT AS xp FROM {{completed_tasks}}
GROUP BY peer ORDER BY xp DESC, peer LIMIT 1
