WITH kept_surveys AS (
    SELECT * FROM raw_surveys WHERE (@day(datalog) BETWEEN '2024-03-15' AND '2024-03-17') IS NOT TRUE
), kept_revisions AS (
    SELECT * FROM raw_revisions
    WHERE (@day(satisfaction_survey_datalog) BETWEEN '2024-03-15' AND '2024-03-17') IS NOT TRUE
), logs AS (
    SELECT satisfaction_survey_id AS id, count(*) AS n_revisions
    FROM (SELECT DISTINCT * FROM @logs_of(kept_revisions, kept_surveys, =)) GROUP BY 1
)
SELECT earlier.id,
    CASE WHEN remains IS NULL THEN 'removed'
        WHEN @day(earlier.datalog) BETWEEN '2024-03-15' AND '2024-03-17' THEN 'reverted' ELSE 'kept' END AS action,
    later.rating_lastUpdate, later.datalog, later.rating_value, coalesce(n_revisions, 0) AS n_revisions
FROM @latest(raw_surveys) earlier
LEFT JOIN (SELECT *, true AS remains FROM @latest(kept_surveys)) later ON earlier.id IS NOT DISTINCT FROM later.id
LEFT JOIN logs ON logs.id = earlier.id
