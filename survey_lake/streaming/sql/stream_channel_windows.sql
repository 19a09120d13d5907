SELECT to_timestamp((floor(epoch(rating_dateTime) / 21600) - back) * 21600) AS window_start, rating_source,
    count(DISTINCT id) AS n_surveys, count(DISTINCT id) FILTER (rating_value BETWEEN 0 AND 6) AS n_bad
FROM raw_surveys, range(4) slides(back)
WHERE id IS NOT NULL AND rating_dateTime IS NOT NULL
GROUP BY 1, 2
