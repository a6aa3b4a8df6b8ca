SELECT * FROM (
    SELECT line_id, unnest([
        if(table_name IN ('p2p', 'autograder') AND v[-2] NOT IN ('Start', 'Success', 'Failure'),
           'unknown_state', NULL),
        if(table_name = 'time_tracking' AND v[5] NOT IN ('1', '2'), 'badge_state', NULL),
        if(table_name = 'transferred_points' AND try_cast(v[4] AS INT) <= 0,
           'points_not_positive', NULL),
        if(table_name = 'transferred_points' AND v[2] = v[3], 'self_payment', NULL),
        if(table_name = 'recommendations' AND v[2] = v[3], 'self_recommendation', NULL)
    ]) AS rule_name, table_name
    FROM {{readable_lines}})
WHERE rule_name IS NOT NULL
