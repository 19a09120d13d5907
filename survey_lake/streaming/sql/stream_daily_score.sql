SELECT store_id, @business_day(rating_dateTime) AS day, count(*) AS n_answers,
    count(*) FILTER (rating_value >= 9) AS n_promoters, count(*) FILTER (rating_value <= 6) AS n_detractors,
    @score AS score
FROM @answers GROUP BY 1, 2
