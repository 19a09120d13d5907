WITH versions AS (
    SELECT *, [id, epoch_us(rating_lastUpdate)] AS version FROM raw_surveys
    WHERE id IS NOT NULL AND rating_lastUpdate IS NOT NULL
), winners AS (
    SELECT *, min(datalog) OVER (PARTITION BY version) AS first_seen,
        max(datalog) OVER (PARTITION BY version) AS last_seen
    FROM versions QUALIFY @recency(version) = 1
)
SELECT id, rating_lastUpdate AS valid_from, lead(rating_lastUpdate) OVER in_order AS valid_to,
    (row_number() OVER in_order)::INT AS version_no, first_seen, last_seen, rating_value, reversed, rating_comment
FROM winners WINDOW in_order AS (PARTITION BY id ORDER BY rating_lastUpdate)
