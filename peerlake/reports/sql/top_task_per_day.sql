SELECT check_date, task FROM checks
GROUP BY check_date, task
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY check_date)
ORDER BY check_date, task
