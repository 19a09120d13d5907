SELECT * FROM raw_surveys
WHERE rating_value BETWEEN 0 AND 6 AND trim(rating_comment, ' ') != '' AND customer_id IS NOT NULL
