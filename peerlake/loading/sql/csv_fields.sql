-- Every field of every well-formed data line, with its value as canonical text.
WITH layouts(table_name, columns) AS (VALUES
    ('peers', 'nickname:text birthday:date'),
    ('tasks', 'title:text parent_task:text max_xp:int'),
    ('checks', 'id:bigint peer:text task:text check_date:date'),
    ('p2p', 'id:bigint check_id:bigint checking_peer:text state:text time_s:time'),
    ('autograder', 'id:bigint check_id:bigint state:text time_s:time'),
    ('transferred_points', 'id:bigint checking_peer:text checked_peer:text points_amount:int'),
    ('friends', 'id:bigint peer1:text peer2:text'),
    ('recommendations', 'id:bigint peer:text recommended_peer:text'),
    ('xp', 'id:bigint check_id:bigint xp_amount:int'),
    ('time_tracking', 'id:bigint peer:text visit_date:date time_s:time state:int'),
    ('routines', 'specific_name:text schema:text name:text type:text many:text body:text'),
    ('parameters', 'specific_name:text ordinal:int name:text mode:text type:text')),
cut AS (
    SELECT line_id, delivery_id, table_name, string_split(columns, ' ') AS columns,
           regexp_extract_all(';' || line_text, ';((?:"[^"]*")+|[^";]*)', 1) AS pieces
    FROM csv_lines JOIN layouts ON file_name = table_name || '.csv'
    WHERE line_no <> 1 AND regexp_full_match(';' || line_text, '(;(("[^"]*")+|[^";]*))+')),
pieces AS (
    SELECT line_id, delivery_id, table_name, generate_subscripts(pieces, 1) AS place,
           string_split(unnest(columns), ':') AS declared, unnest(pieces) AS piece
    FROM cut WHERE len(pieces) = len(columns)),
unquoted AS (
    SELECT *, declared[1] AS column_name, declared[2] AS kind,
           CASE WHEN column_name = 'parent_task' AND piece IN ('None', '"None"') THEN NULL
                WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"')
                ELSE nullif(piece, '')
           END AS raw
    FROM pieces)
SELECT line_id, delivery_id, table_name, place, column_name, kind, raw,
       CASE WHEN kind = 'text' THEN raw
            WHEN kind = 'int' AND raw SIMILAR TO '[-+]?[0-9]+' THEN try_cast(raw AS INT)::TEXT
            WHEN kind = 'bigint' AND raw SIMILAR TO '[-+]?[0-9]+' THEN try_cast(raw AS BIGINT)::TEXT
            WHEN kind = 'date' AND raw NOT LIKE '%0000%'
             AND raw SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}'
            THEN try_strptime(raw, ['%Y-%m-%d', '%d.%m.%Y'])::DATE::TEXT
            WHEN kind = 'time' AND raw < '24'
             AND raw SIMILAR TO '[0-2][0-9]:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?'
            THEN epoch(try_cast(raw[:8] AS TIME))::INT::TEXT
       END AS value
FROM unquoted
