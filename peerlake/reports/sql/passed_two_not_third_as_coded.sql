WITH done AS {{awarded_checks}}
SELECT peer FROM done WHERE task = 'G2_brisk_ledger'
INTERSECT SELECT peer FROM done WHERE task = 'DB1_amber_beacon'
INTERSECT SELECT peer FROM done WHERE task <> 'N1_tiny_maze'
INTERSECT SELECT nickname FROM peers
