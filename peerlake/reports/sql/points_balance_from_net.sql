SELECT * FROM {{points_balance}} ORDER BY points_change DESC, peer
