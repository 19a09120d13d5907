WITH numbered AS (
    SELECT satisfaction_survey_id AS id, satisfaction_survey_rating_lastUpdate AS rating_lastUpdate,
        satisfaction_survey_datalog AS datalog, row_number() OVER (PARTITION BY to_json(raw_revisions)) AS copy_no
    FROM raw_revisions
), fates AS (
    SELECT datalog, CASE
        WHEN id IS NULL OR rating_lastUpdate IS NULL OR datalog IS NULL THEN 'null_key'
        WHEN delivered IS NULL THEN 'orphan'
        WHEN won IS NULL THEN 'superseded'
        WHEN copy_no > 1 THEN 'duplicate'
        ELSE 'kept'
    END AS fate
    FROM numbered
    LEFT JOIN (SELECT DISTINCT id, rating_lastUpdate, datalog, true AS delivered FROM raw_surveys)
        USING (id, rating_lastUpdate, datalog)
    LEFT JOIN (SELECT id, rating_lastUpdate, datalog, true AS won FROM @surveys) USING (id, rating_lastUpdate, datalog)
)
SELECT @day(datalog) AS batch_date, count(*) AS n_rows, count(*) FILTER (fate = 'null_key') AS n_null_key,
    count(*) FILTER (fate = 'orphan') AS n_orphan, count(*) FILTER (fate = 'superseded') AS n_superseded,
    count(*) FILTER (fate = 'duplicate') AS n_duplicate, count(*) FILTER (fate = 'kept') AS n_kept
FROM fates GROUP BY 1
