SELECT satisfaction_survey_id AS id, satisfaction_survey_rating_lastUpdate AS rating_lastUpdate,
    satisfaction_survey_datalog AS datalog, revisions_callOperator, revisions_dateTime
FROM raw_revisions
