WITH surveys AS @surveys, observed AS (
    SELECT s.id, s.rating_value, count(later.id) AS n_later
    FROM surveys s LEFT JOIN surveys later
        ON later.customer_id = s.customer_id AND later.id != s.id
        AND later."timestamp" > s.rating_dateTime AND later."timestamp" <= s.rating_dateTime + INTERVAL 1440 HOUR
    WHERE s.rating_value BETWEEN 0 AND 10 AND s.customer_id IS NOT NULL
        AND s.rating_dateTime + INTERVAL 1440 HOUR <= (SELECT max("timestamp") FROM surveys)
    GROUP BY 1, 2
)
SELECT rating_value, count(*) AS n_observed, count(*) FILTER (n_later > 0) AS n_returned,
    sum(n_later)::BIGINT AS n_later_purchases, n_returned / n_observed AS return_rate
FROM observed GROUP BY 1
