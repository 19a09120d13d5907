SELECT store_id, @start_of('month', "timestamp") AS month, count(*) AS n_surveys,
    count(*) FILTER (rating_value IS NULL) AS n_unrated,
    count(*) FILTER (rating_value NOT BETWEEN 0 AND 10) AS n_off_scale,
    count(*) FILTER (rating_value BETWEEN 0 AND 10) AS n_answers,
    n_answers / n_surveys AS answered_share,
    count(*) FILTER (rating_value BETWEEN 0 AND 10 AND trim(rating_comment, ' ') != '') / nullif(n_answers, 0)
        AS commented_share,
    count(*) FILTER (
        rating_value BETWEEN 0 AND 10 AND (@email(customer_email) IS NOT NULL OR @phone(customer_phone) IS NOT NULL)
    ) / nullif(n_answers, 0) AS reachable_share
FROM @surveys GROUP BY 1, 2
