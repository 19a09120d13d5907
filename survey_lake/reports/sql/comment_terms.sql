WITH words AS (
    SELECT id, rating_value <= 6 AS bad,
        unnest(list_distinct(regexp_extract_all(lower(strip_accents(rating_comment)), '[a-z]{3,}'))) AS term
    FROM @answers WHERE rating_value NOT IN (7, 8)
), totals AS (
    SELECT count(DISTINCT id) FILTER (bad) AS all_bad, count(DISTINCT id) FILTER (NOT bad) AS all_good FROM words
)
SELECT term, count(*) FILTER (bad) AS n_detractors, count(*) FILTER (NOT bad) AS n_promoters,
    ((n_detractors + 1) / (all_bad + 2)) / ((n_promoters + 1) / (all_good + 2)) AS ratio
FROM words, totals GROUP BY term, all_bad, all_good HAVING count(*) >= 5
