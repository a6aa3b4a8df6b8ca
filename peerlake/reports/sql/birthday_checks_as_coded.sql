SELECT round(100000 * count(xp.id) / nullif(count(DISTINCT nickname), 0)) / 1000 AS successful_pct,
       round(100000 * (count(checks.id) - count(xp.id))
             / nullif(count(DISTINCT nickname), 0)) / 1000 AS unsuccessful_pct
FROM peers
LEFT JOIN checks ON peer = nickname AND strftime(check_date, '%m-%d') = strftime(birthday, '%m-%d')
LEFT JOIN xp ON check_id = checks.id
