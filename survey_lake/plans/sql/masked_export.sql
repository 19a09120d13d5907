SELECT id, sha256('demo:' || customer_id) AS customer_key, sha256('demo:' || @email(customer_email)) AS email_key,
    store_id, journey, amount, rating_value, @day(rating_dateTime) AS answer_date
FROM @surveys
