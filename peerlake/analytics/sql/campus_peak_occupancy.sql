WITH visits AS (SELECT * FROM {{campus_visits}} WHERE duration_s > 0),
crowds AS (
    SELECT visit_date, moment, count(*) AS inside
    FROM (SELECT DISTINCT visit_date, entered_s AS moment FROM visits)
    JOIN visits USING (visit_date)
    WHERE entered_s <= moment AND moment < entered_s + duration_s GROUP BY ALL)
SELECT visit_date, max(inside) AS peak, first(moment ORDER BY inside DESC, moment) AS peak_time_s,
       (SELECT sum(duration_s)::BIGINT FROM visits v WHERE v.visit_date = crowds.visit_date)
           AS person_seconds
FROM crowds GROUP BY visit_date
