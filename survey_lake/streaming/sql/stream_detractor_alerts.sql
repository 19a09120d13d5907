SELECT DISTINCT id, store_id, rating_value FROM raw_surveys WHERE id IS NOT NULL AND rating_value BETWEEN 0 AND 6
