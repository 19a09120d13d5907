WITH versions AS (
    SELECT id, greatest(@day(rating_lastUpdate) - min(@day("timestamp")), 0)::INT AS age_days
    FROM raw_surveys WHERE id IS NOT NULL AND rating_lastUpdate IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY id, rating_lastUpdate
)
SELECT ages.age_days, count(*) FILTER (v.age_days = ages.age_days) AS n_versions,
    count(*) FILTER (v.age_days <= ages.age_days) / count(*) AS covered_share,
    count(DISTINCT id) FILTER (v.age_days > ages.age_days) AS n_surveys_missed
FROM (SELECT DISTINCT age_days FROM versions) ages, versions v GROUP BY 1
