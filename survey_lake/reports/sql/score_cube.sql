SELECT grouping(journey, "type", source)::INT AS level, journey, "type", source, count(*) AS n_answers,
    count(DISTINCT customer_id) AS n_customers, @score AS score
FROM (
    SELECT @label(journey) AS journey, @label("type") AS "type", @label(rating_source) AS source, customer_id,
        rating_value
    FROM @answers
)
GROUP BY CUBE (journey, "type", source) HAVING count(*) > 0
