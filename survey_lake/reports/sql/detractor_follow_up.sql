SELECT store_id, count(*) AS n_cases, count(hours) AS n_contacted, count(*) FILTER (hours <= 48) AS n_within_48h,
    median(hours) AS median_hours, count(*) FILTER (rating_value BETWEEN 7 AND 10) AS n_recovered
FROM (SELECT *, (epoch_us(contacted) - epoch_us(opened)) / 3600e6 AS hours FROM @cases)
GROUP BY 1
