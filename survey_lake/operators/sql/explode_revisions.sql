SELECT id AS satisfaction_survey_id, @time_text(datalog) AS satisfaction_survey_datalog,
    @time_text(rating.lastUpdate) AS satisfaction_survey_rating_lastUpdate, unnest(revisions) AS revisions
FROM survey_docs
