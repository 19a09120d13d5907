WITH windows AS @next_windows,
fetched AS (
    SELECT json_merge_patch(
        doc, json_object('datalog', strftime(run_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'))
    ) AS doc
    FROM @judged(windows) JOIN @records USING (feed_id)
    WHERE ok AND day BETWEEN date_from AND date_to
),
landed AS (SELECT doc FROM @landed UNION ALL SELECT doc FROM fetched),
deliveries AS @flat_surveys(landed),
elements AS @flat_revisions(landed),
logs AS (
    SELECT satisfaction_survey_id AS id, count(*) AS n
    FROM (SELECT DISTINCT * FROM @logs_of(elements, deliveries, =)) GROUP BY ALL
)
SELECT s.*, coalesce(n, 0) AS n_revisions FROM @latest(deliveries) s LEFT JOIN logs USING (id)
