WITH lines AS MATERIALIZED {{line_faults}},
orphans AS (
    SELECT line_id FROM {{unstored_parents}} p
    ANTI JOIN lines l ON l.delivery_id = p.delivery_id AND table_name = parent AND v[1] = value),
bad AS (SELECT * FROM lines WHERE fault IS NOT NULL OR line_id IN (FROM orphans)),
expected AS (
    SELECT DISTINCT delivery_id,
           unnest((SELECT list(table_name) FROM {{table_names}})) AS table_name
    FROM csv_lines),
files AS (
    SELECT e.delivery_id, table_name, count_if(line_no <> 1)::BIGINT AS lines_read,
           count(*) FILTER (line_id IN (SELECT line_id FROM bad)) AS bad_lines
    FROM expected e LEFT JOIN csv_lines l
      ON l.delivery_id = e.delivery_id AND file_name = table_name || '.csv'
    GROUP BY ALL)
SELECT *, count(lines_read) OVER whole = 10 AND sum(bad_lines) OVER whole = 0 AS loaded,
       if(loaded, lines_read, 0) AS rows_added
FROM files WINDOW whole AS (PARTITION BY delivery_id)
