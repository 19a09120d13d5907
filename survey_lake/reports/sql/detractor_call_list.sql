SELECT id, store_id, customer_id, rating_value, rating_dateTime, rating_comment,
    row_number() OVER (PARTITION BY store_id ORDER BY rating_value, rating_dateTime NULLS LAST, id) AS queue_position
FROM @surveys
WHERE rating_value BETWEEN 0 AND 6 AND customer_id IS NOT NULL AND trim(rating_comment, ' ') != ''
    AND reversed IS NOT TRUE AND id NOT IN (SELECT satisfaction_survey_id FROM @revisions)
