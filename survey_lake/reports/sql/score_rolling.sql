WITH dated AS (
    SELECT store_id, @business_day(rating_dateTime) AS day, @points AS points
    FROM @answers WHERE store_id IS NOT NULL AND rating_dateTime IS NOT NULL
)
SELECT d.store_id, d.day, count(*) FILTER (a.day = d.day) AS n_answers,
    count(*) FILTER (a.day >= d.day - 29) AS n_answers_30d, avg(points) FILTER (a.day >= d.day - 29) AS score_30d,
    avg(points) FILTER (year(a.day) = year(d.day)) AS score_ytd
FROM (SELECT DISTINCT store_id, day FROM dated) d JOIN dated a ON a.store_id = d.store_id AND a.day <= d.day
GROUP BY 1, 2
