WITH keys AS (
    SELECT 'raw_surveys' AS table_name, id, rating_lastUpdate, datalog FROM raw_surveys
    UNION ALL
    SELECT 'raw_revisions', satisfaction_survey_id, satisfaction_survey_rating_lastUpdate, satisfaction_survey_datalog
    FROM raw_revisions
), winners AS (SELECT id, rating_lastUpdate, datalog, true AS won FROM @latest(raw_surveys))
SELECT table_name, @day(k.datalog) AS batch_date, count(*) AS n_before,
    count(*) FILTER (won OR k.datalog >= (SELECT max(datalog) - INTERVAL 720 HOUR FROM raw_surveys)) AS n_after
FROM keys k LEFT JOIN winners w
    ON k.id IS NOT DISTINCT FROM w.id AND k.rating_lastUpdate IS NOT DISTINCT FROM w.rating_lastUpdate
    AND k.datalog IS NOT DISTINCT FROM w.datalog
GROUP BY 1, 2
