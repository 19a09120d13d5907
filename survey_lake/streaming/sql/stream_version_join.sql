SELECT DISTINCT id, rating_lastUpdate, datalog, store_id, rating_value, revisions_callOperator, revisions_dateTime
FROM raw_surveys JOIN raw_revisions
    ON id = satisfaction_survey_id AND rating_lastUpdate = satisfaction_survey_rating_lastUpdate
    AND datalog = satisfaction_survey_datalog
