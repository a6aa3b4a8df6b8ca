SELECT round(100000 * count(DISTINCT peer) FILTER (outcome = 'success')
             / nullif(count(DISTINCT nickname), 0)) / 1000 AS successful_pct,
       round(100000 * count(DISTINCT peer) FILTER (outcome = 'failure')
             / nullif(count(DISTINCT nickname), 0)) / 1000 AS unsuccessful_pct
FROM peers LEFT JOIN {{check_outcomes}}
  ON peer = nickname AND strftime(check_date, '%m-%d') = strftime(birthday, '%m-%d')
