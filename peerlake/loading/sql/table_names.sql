SELECT unnest(['peers', 'tasks', 'checks', 'p2p', 'autograder', 'transferred_points', 'friends',
               'recommendations', 'xp', 'time_tracking']) AS table_name
