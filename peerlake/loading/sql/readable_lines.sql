SELECT line_id, delivery_id, table_name, list(value ORDER BY place) AS v
FROM {{csv_fields}} GROUP BY ALL HAVING count(raw) = count(value)
