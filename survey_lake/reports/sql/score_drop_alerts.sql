WITH dated AS (
    SELECT store_id, @start_of('week', rating_dateTime) AS week, rating_value <= 6 AS bad
    FROM @answers WHERE store_id IS NOT NULL AND rating_dateTime IS NOT NULL
), weeks AS (
    SELECT w.store_id, w.week, count(*) FILTER (a.week = w.week) AS n, count(*) FILTER (a.week = w.week AND bad) AS d,
        count(*) FILTER (a.week < w.week) AS m, count(*) FILTER (a.week < w.week AND bad) AS b, (d + b) / (n + m) AS p
    FROM (SELECT DISTINCT store_id, week FROM dated) w
    JOIN dated a ON a.store_id = w.store_id AND a.week BETWEEN w.week - 28 AND w.week
    GROUP BY 1, 2
)
SELECT store_id, week, n AS n_answers, d AS n_detractors, m AS n_base, b AS n_base_detractors,
    CASE WHEN m > 0 AND p > 0 AND p < 1 THEN (d / n - b / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z,
    coalesce(n >= 5 AND m >= 5 AND z > 2.33, false) AS alert
FROM weeks
