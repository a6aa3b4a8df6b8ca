WITH counts AS (
    SELECT visit_date AS day, (time_s // 3600)::INT AS hour, state AS gate, count(*) AS n
    FROM time_tracking GROUP BY ALL),
slots AS (
    SELECT DISTINCT day + 7 * weeks::INT AS visit_date, hour AS hour_of_day, gate AS state
    FROM counts, range(6) later(weeks))
SELECT visit_date, hour_of_day, state,
       max(coalesce(n, 0)) FILTER (weeks = 0) AS swipes,
       (median(coalesce(n, 0)) FILTER (weeks > 0))::BIGINT AS usual,
       usual >= 10 AND 4 * swipes < usual AS outage
FROM slots CROSS JOIN range(6) earlier(weeks)
LEFT JOIN counts ON day = visit_date - 7 * weeks::INT AND hour = hour_of_day AND gate = state
WHERE visit_date <= (SELECT max(day) FROM counts)
GROUP BY visit_date, hour_of_day, state HAVING swipes > 0 OR usual > 0
