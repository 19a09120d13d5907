SELECT transactionId, count(*) AS n_surveys, first(id ORDER BY rating_dateTime NULLS LAST, id) AS first_id,
    min(rating_value) FILTER (rating_value BETWEEN 0 AND 10) AS min_rating,
    max(rating_value) FILTER (rating_value BETWEEN 0 AND 10) AS max_rating,
    count(DISTINCT customer_id) AS n_customers
FROM @surveys WHERE transactionId IS NOT NULL GROUP BY 1 HAVING count(*) > 1
