WITH named AS (
    SELECT store_id, rating_dateTime, id, @label(store_name) AS name,
        name IS DISTINCT FROM lag(name) OVER (PARTITION BY store_id ORDER BY rating_dateTime, id) AS starts
    FROM @surveys WHERE store_id IS NOT NULL AND rating_dateTime IS NOT NULL AND name IS NOT NULL
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY store_id ORDER BY rating_dateTime, id))::INT AS period_no FROM named
)
SELECT store_id, period_no, name, min(rating_dateTime) AS valid_from,
    lead(min(rating_dateTime)) OVER (PARTITION BY store_id ORDER BY period_no) AS valid_to, count(*) AS n_surveys
FROM numbered GROUP BY 1, 2, 3
