SELECT monthname(birthday) AS birth_month,
       round(100000 * count_if(time_s < 43200) / count(*)) / 1000 AS early_entries_pct
FROM time_tracking JOIN peers ON nickname = peer
WHERE state = 1 GROUP BY birth_month ORDER BY min(month(birthday))
