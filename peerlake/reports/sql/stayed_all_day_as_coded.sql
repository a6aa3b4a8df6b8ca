SELECT peer FROM time_tracking WHERE visit_date = DATE '2024-06-12'
GROUP BY peer HAVING list(state) = [1] ORDER BY peer
