SELECT id, store_id, @rating_class AS rating_class, rating_value, rating_comment,
    count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM @answers
WINDOW stratum AS (PARTITION BY store_id, rating_class)
QUALIFY row_number() OVER (PARTITION BY store_id, rating_class ORDER BY sha256('audit:' || id)) <= 5
