SELECT peer, task, xp_amount AS xp FROM xp JOIN checks ON checks.id = xp.check_id
