WITH lines AS MATERIALIZED (FROM {{line_faults}} WHERE table_name = 'time_tracking')
SELECT v[1]::BIGINT AS id, delivery_id, v[2] AS peer, v[3]::DATE AS visit_date,
       v[4]::INT AS time_s, v[5]::INT AS state
FROM lines
WHERE delivery_id NOT IN (
    SELECT delivery_id FROM lines
    WHERE fault IS NOT NULL OR line_id IN (SELECT line_id FROM {{unstored_parents}}))
