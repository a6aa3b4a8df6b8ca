WITH gains AS (
    SELECT peer, date_trunc('month', check_date)::DATE AS month_start, sum(xp_amount) AS gained
    FROM xp JOIN checks ON checks.id = check_id GROUP BY ALL),
grid AS (
    SELECT peer, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM gains), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM gains GROUP BY peer),
totals AS (
    SELECT month_start, peer, coalesce(gained, 0)::BIGINT AS xp_gained,
           (sum(gained) OVER (PARTITION BY peer ORDER BY month_start))::BIGINT AS xp_total
    FROM grid LEFT JOIN gains USING (peer, month_start))
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY xp_total DESC) AS standing FROM totals
