WITH documents AS (
    SELECT * FROM (SELECT *, @time(doc, 'datalog') AS stamped FROM @documents)
    WHERE @day(stamped) BETWEEN '2024-07-01' AND '2024-09-01'
), stored AS (
    SELECT id, rating_lastUpdate, datalog, true AS is_survey FROM raw_surveys
    UNION ALL
    SELECT satisfaction_survey_id, satisfaction_survey_rating_lastUpdate, satisfaction_survey_datalog, false
    FROM raw_revisions
), afterwards AS (
    SELECT * FROM stored WHERE (@day(datalog) IN (SELECT @day(stamped) FROM documents)) IS NOT TRUE
    UNION ALL
    SELECT id, rating_lastUpdate, datalog, true FROM @flat_surveys(documents)
    UNION ALL
    SELECT satisfaction_survey_id, satisfaction_survey_rating_lastUpdate, satisfaction_survey_datalog, false
    FROM @flat_revisions(documents)
)
SELECT id, rating_lastUpdate, datalog, @day(datalog) AS batch_date,
    count(*) FILTER (is_survey) AS n_surveys, count(*) FILTER (NOT is_survey) AS n_revisions
FROM afterwards GROUP BY ALL
