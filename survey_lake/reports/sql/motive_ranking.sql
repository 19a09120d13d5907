WITH documents AS @current_documents, cited AS (
    SELECT id, store.id AS store_id, rating.value AS rating_value, 'negative' AS polarity,
        unnest(@labels(rating.motives.negative)) AS motive
    FROM documents
    UNION ALL
    SELECT id, store.id, rating.value, 'positive', unnest(@labels(rating.motives.positive)) FROM documents
), counted AS (SELECT *, count(DISTINCT id) OVER (PARTITION BY store_id, polarity) AS n_citing FROM cited)
SELECT store_id, polarity,
    (row_number() OVER (PARTITION BY store_id, polarity ORDER BY count(*) DESC, motive))::INT AS rank,
    motive, count(*) AS n_surveys, count(*) / n_citing AS share,
    avg(rating_value) FILTER (rating_value BETWEEN 0 AND 10) AS mean_rating
FROM counted GROUP BY store_id, polarity, motive, n_citing QUALIFY rank <= 3
