SELECT * FROM {{validate_xp}}
