WITH moves AS (
    SELECT customer_id, lag(@rating_class) OVER in_order AS from_class, @rating_class AS to_class,
        (epoch_us(rating_dateTime) - lag(epoch_us(rating_dateTime)) OVER in_order) / 86400e6 AS days
    FROM @answers WHERE customer_id IS NOT NULL AND rating_dateTime IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY rating_dateTime, id)
)
SELECT from_class, to_class, count(*) AS n_moves, count(DISTINCT customer_id) AS n_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share, avg(days) AS mean_days
FROM moves WHERE from_class IS NOT NULL GROUP BY 1, 2
