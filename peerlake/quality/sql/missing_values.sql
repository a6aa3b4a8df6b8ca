SELECT line_id, column_name, table_name FROM {{csv_fields}}
WHERE raw IS NULL AND place > 1 AND table_name NOT IN ('routines', 'parameters')
  AND column_name NOT IN ('parent_task', 'points_amount', 'recommended_peer')
  AND (column_name <> 'state' OR table_name = 'time_tracking')
