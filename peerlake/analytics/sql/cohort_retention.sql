WITH active AS (
    SELECT peer, date_trunc('month', check_date)::DATE AS month FROM checks
    UNION SELECT peer, date_trunc('month', visit_date)::DATE FROM time_tracking WHERE state = 1),
grid AS (
    SELECT peer, min(month) AS cohort_month,
           unnest(generate_series(
               0, date_diff('month', min(month), (SELECT max(month) FROM active)))) AS since
    FROM active GROUP BY peer)
SELECT cohort_month, since::INT AS months_since, count(*) AS cohort_size,
       count(month) AS active_peers
FROM grid LEFT JOIN active
  ON active.peer = grid.peer AND month = cohort_month + to_months(since::INT)
GROUP BY cohort_month, since
