SELECT * FROM checks WHERE id IN (SELECT check_id FROM xp)
