WITH documents AS @documents,
surveys AS (
    SELECT * EXCLUDE (landed), count(*) FILTER (landed) AS expected, count(*) FILTER (NOT landed) AS kept
    FROM (SELECT *, false AS landed FROM raw_surveys UNION ALL SELECT *, true FROM @flat_surveys(documents))
    GROUP BY ALL
), revisions AS (
    SELECT * EXCLUDE (landed), count(*) FILTER (landed) AS expected, count(*) FILTER (NOT landed) AS kept
    FROM (SELECT *, false AS landed FROM raw_revisions UNION ALL SELECT *, true FROM @flat_revisions(documents))
    GROUP BY ALL
), dates AS (
    SELECT @day(datalog) AS batch_date, bool_and(same) AS all_same,
        CAST(sum(expected) AS BIGINT) AS n_expected, CAST(sum(kept) AS BIGINT) AS n_stored
    FROM (
        SELECT datalog, expected = kept AS same, expected, kept FROM surveys
        UNION ALL
        SELECT satisfaction_survey_datalog, expected = kept, 0, 0 FROM revisions
    )
    GROUP BY ALL
)
SELECT batch_date,
    CASE WHEN all_same THEN 'intact' WHEN n_expected = 0 THEN 'history' WHEN n_stored = 0 THEN 'missing'
        WHEN n_stored > n_expected THEN 'surplus' ELSE 'differs' END AS status,
    n_expected, n_stored,
    CASE WHEN batch_date IS NULL THEN n_stored ELSE greatest(n_expected, n_stored) END AS n_after
FROM dates
