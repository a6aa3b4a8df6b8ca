SELECT line_id, column_name,
       if(kind = 'text', value, NULL) AS text_value,
       if(kind IN ('int', 'bigint', 'time'), value, NULL)::BIGINT AS number_value,
       if(kind = 'date', value, NULL)::DATE AS date_value,
       raw IS NULL OR value IS NOT NULL AS fits
FROM {{csv_fields}} WHERE table_name NOT IN ('routines', 'parameters')
