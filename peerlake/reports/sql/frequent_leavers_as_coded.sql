SELECT peer FROM time_tracking
GROUP BY peer HAVING count_if(state = 2 AND visit_date > DATE '2024-11-15') > 3
