WITH documents AS (
    SELECT * FROM (SELECT *, @time(doc, 'datalog') AS stamped FROM @documents)
    WHERE @day(stamped) BETWEEN '2024-01-01' AND '2024-12-31'
), deliveries AS (
    SELECT * FROM raw_surveys WHERE (@day(datalog) IN (SELECT @day(stamped) FROM documents)) IS NOT TRUE
    UNION ALL SELECT * FROM @flat_surveys(documents)
), entries AS (
    SELECT * FROM raw_revisions
    WHERE (@day(satisfaction_survey_datalog) IN (SELECT @day(stamped) FROM documents)) IS NOT TRUE
    UNION ALL SELECT * FROM @flat_revisions(documents)
), logs AS (SELECT DISTINCT * FROM @logs_of(entries, deliveries, =)),
changed_logs AS ((FROM logs EXCEPT FROM @revisions) UNION ALL (FROM @revisions EXCEPT FROM logs)),
earlier AS (SELECT id, to_json(s) AS content FROM @latest(raw_surveys) s),
later AS (SELECT id, rating_lastUpdate, datalog, to_json(s) AS content FROM @latest(deliveries) s)
SELECT coalesce(later.id, earlier.id) AS id,
    CASE WHEN earlier.content IS NULL THEN 'missing' WHEN later.content IS NULL THEN 'surplus'
        WHEN earlier.content != later.content THEN 'differs' ELSE 'log_differs' END AS status,
    rating_lastUpdate, datalog,
    (SELECT count(*) FROM logs WHERE satisfaction_survey_id = later.id) AS n_revisions
FROM later FULL JOIN earlier ON later.id IS NOT DISTINCT FROM earlier.id
WHERE earlier.content IS DISTINCT FROM later.content OR later.id IN (SELECT satisfaction_survey_id FROM changed_logs)
