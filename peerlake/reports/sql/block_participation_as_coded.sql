WITH flags AS (
    SELECT bool_or(starts_with(title, 'N')) AS in_a, bool_or(starts_with(title, 'DB')) AS in_b
    FROM checks JOIN tasks ON title = task GROUP BY peer),
counts AS (
    SELECT count(*) FILTER (in_a) AS a, count(*) FILTER (in_b) AS b,
           count(*) FILTER (in_a AND in_b) AS c, (SELECT nullif(count(*), 0) FROM peers) AS t
    FROM flags)
SELECT round(100000 * a / t) / 1000 AS started_block1,
       round(100000 * b / t) / 1000 AS started_block2,
       round(100000 * c / t) / 1000 AS started_both,
       round(100000 * (t - a - b - c) / t) / 1000 AS started_neither
FROM counts
