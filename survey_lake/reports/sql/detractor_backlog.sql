WITH cases AS (
    SELECT store_id, @day(opened) AS opens, @day(contacted) AS closes FROM @cases WHERE store_id IS NOT NULL
), calendar AS (
    SELECT store_id, first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM (SELECT store_id, min(opens) AS first_day FROM cases GROUP BY 1),
        (SELECT max(greatest(opens, closes)) AS last_day FROM cases)
)
SELECT store_id, day, count(*) FILTER (opens = day) AS n_opened, count(*) FILTER (closes = day) AS n_closed,
    count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS n_open
FROM calendar JOIN cases USING (store_id) GROUP BY 1, 2
