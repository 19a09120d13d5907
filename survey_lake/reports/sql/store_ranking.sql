WITH dated AS (
    SELECT @start_of('quarter', rating_dateTime) AS quarter, store_id, rating_value
    FROM @answers WHERE store_id IS NOT NULL AND rating_dateTime IS NOT NULL
), stores AS (
    SELECT quarter, store_id, count(*) AS n_answers, @score AS score,
        count(*) FILTER (rating_value >= 9) / count(*) AS p, count(*) FILTER (rating_value <= 6) / count(*) AS d
    FROM dated GROUP BY 1, 2 HAVING count(*) >= 5
), quarters AS (SELECT quarter, @score AS quarter_score FROM dated GROUP BY 1)
SELECT quarter, store_id, n_answers, score, 196 * sqrt((p + d - (p - d) ** 2) / n_answers) AS margin,
    (rank() OVER (PARTITION BY quarter ORDER BY score DESC))::INT AS rank, quarter_score,
    CASE WHEN score - quarter_score > margin THEN 'above' WHEN quarter_score - score > margin THEN 'below'
        ELSE 'even' END AS standing
FROM stores JOIN quarters USING (quarter)
