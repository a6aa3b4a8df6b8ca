WITH lines AS MATERIALIZED (FROM {{readable_lines}} WHERE table_name = 'p2p')
SELECT v[1]::BIGINT AS id, v[2]::BIGINT AS check_id, v[3] AS checking_peer, v[4] AS state,
       v[5]::INT AS time_s
FROM lines
