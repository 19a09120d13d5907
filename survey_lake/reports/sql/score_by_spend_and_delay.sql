WITH placed AS (
    SELECT rating_value, CASE WHEN amount > 0 THEN amount END AS spend,
        CASE WHEN amount > 0 THEN
            1 + 10 * (rank() OVER (PARTITION BY amount > 0 ORDER BY amount) - 1)
                // count(*) OVER (PARTITION BY amount > 0)
        END AS decile,
        (epoch_us(rating_dateTime) - epoch_us("timestamp")) / 3600e6 AS hours
    FROM @answers
)
SELECT decile::INT AS spend_decile,
    CASE WHEN hours IS NULL OR hours < 0 THEN 'unknown' WHEN hours < 24 THEN 'day' WHEN hours < 168 THEN 'week'
        ELSE 'later' END AS delay_band,
    count(*) AS n_answers, @score AS score, min(spend) AS min_amount, max(spend) AS max_amount
FROM placed GROUP BY 1, 2
