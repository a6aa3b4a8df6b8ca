SELECT 'net_transfers' AS report, count(*) AS row_count FROM {{net_transfers}}
UNION ALL SELECT 'completed_tasks', count(*) FROM {{completed_tasks}}
UNION ALL SELECT 'stayed_all_day', count(*) FROM {{stayed_all_day}}
UNION ALL SELECT 'points_balance', count(*) FROM {{points_balance}}
UNION ALL SELECT 'points_balance_from_net', count(*) FROM {{points_balance_from_net}}
UNION ALL SELECT 'top_task_per_day', count(*) FROM {{top_task_per_day}}
UNION ALL SELECT 'block_completers', count(*) FROM {{block_completers}}
UNION ALL SELECT 'recommended_reviewers', count(*) FROM {{recommended_reviewers}}
UNION ALL SELECT 'block_participation', count(*) FROM {{block_participation}}
UNION ALL SELECT 'birthday_checks', count(*) FROM {{birthday_checks}}
UNION ALL SELECT 'passed_two_not_third', count(*) FROM {{passed_two_not_third}}
UNION ALL SELECT 'prerequisite_depth', count(*) FROM {{prerequisite_depth}}
UNION ALL SELECT 'lucky_days', count(*) FROM {{lucky_days}}
UNION ALL SELECT 'top_xp_peer', count(*) FROM {{top_xp_peer}}
UNION ALL SELECT 'early_arrivers', count(*) FROM {{early_arrivers}}
UNION ALL SELECT 'frequent_leavers', count(*) FROM {{frequent_leavers}}
UNION ALL SELECT 'early_entry_share', count(*) FROM {{early_entry_share}}
