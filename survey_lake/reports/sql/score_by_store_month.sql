WITH months AS (
    SELECT store_id, @start_of('month', rating_dateTime) AS month, count(*) AS n_answers,
        count(*) FILTER (rating_value >= 9) AS n_promoters, count(*) FILTER (rating_value IN (7, 8)) AS n_passives,
        count(*) FILTER (rating_value <= 6) AS n_detractors, avg(rating_value) AS mean_rating, @score AS score
    FROM @answers GROUP BY 1, 2
)
SELECT m.*, earlier.score AS previous_score
FROM months m LEFT JOIN months earlier
    ON m.store_id IS NOT DISTINCT FROM earlier.store_id AND earlier.month = m.month - INTERVAL 1 MONTH
