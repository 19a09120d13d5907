SELECT DISTINCT *,
    satisfaction_survey_id IS NULL OR satisfaction_survey_datalog IS NULL
        OR satisfaction_survey_rating_lastUpdate IS NULL AS null_key
FROM @logs_of(raw_revisions, raw_surveys, IS NOT DISTINCT FROM)
