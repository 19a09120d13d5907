WITH known AS (
    SELECT *, [id, epoch(known_month)::BIGINT] AS snapshot
    FROM (SELECT DISTINCT @start_of('month', datalog) AS known_month FROM raw_surveys)
    JOIN raw_surveys ON @start_of('month', datalog) <= known_month
    WHERE id IS NOT NULL
)
SELECT known_month, @start_of('month', rating_dateTime) AS answer_month, count(*) AS n_answers, @score AS score
FROM (SELECT * FROM known QUALIFY @recency(snapshot) = 1)
WHERE rating_value BETWEEN 0 AND 10 AND rating_dateTime IS NOT NULL
GROUP BY 1, 2
