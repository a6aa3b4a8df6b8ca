WITH moves AS {{point_moves}},
earnings AS (SELECT checking_peer AS peer, check_date, count(*) AS points FROM moves GROUP BY ALL),
spending AS (SELECT checked_peer AS peer, check_date, count(*) AS points FROM moves GROUP BY ALL)
SELECT peer, check_date, coalesce(e.points, 0) AS earned, coalesce(s.points, 0) AS spent,
       (sum(earned - spent) OVER (PARTITION BY peer ORDER BY check_date))::BIGINT AS balance
FROM earnings e FULL JOIN spending s USING (peer, check_date)
