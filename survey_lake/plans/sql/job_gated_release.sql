WITH lines AS @landed,
deliveries AS @flat_surveys(lines),
in_history AS (
    UNPIVOT (SELECT count(*) AS n_history, count(*) - count(COLUMNS(*)) FROM raw_surveys)
    ON COLUMNS(* EXCLUDE n_history) INTO NAME name VALUE null_in_history
), in_batches AS (
    UNPIVOT (SELECT datalog AS batch, count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM deliveries GROUP BY 1)
    ON COLUMNS(* EXCLUDE (batch, n_rows)) INTO NAME name VALUE null_in_batch
), places AS (
    SELECT column_name AS name, ordinal_position AS place
    FROM information_schema.columns WHERE table_name = 'raw_surveys'
), batches AS (
    SELECT batch, n_rows, string_agg(name, ',' ORDER BY place) FILTER (
        4 * (null_in_batch::HUGEINT * greatest(n_history, 1) - null_in_history::HUGEINT * n_rows)
            > n_rows::HUGEINT * greatest(n_history, 1)
    ) AS failed_columns
    FROM in_batches JOIN in_history USING (name) JOIN places USING (name) GROUP BY ALL
), surveys AS (
    SELECT * FROM raw_surveys
    UNION ALL
    SELECT d.* FROM deliveries d JOIN batches ON datalog IS NOT DISTINCT FROM batch AND failed_columns IS NULL
), revisions AS (
    SELECT * FROM raw_revisions
    UNION ALL
    SELECT r.* FROM @flat_revisions(lines) r
    JOIN batches ON satisfaction_survey_datalog = batch AND failed_columns IS NULL
), published_surveys AS (
    SELECT datalog, count(*) AS n FROM @latest(surveys) GROUP BY 1
), published_revisions AS (
    SELECT satisfaction_survey_datalog AS datalog, count(*) AS n
    FROM (SELECT DISTINCT * FROM @logs_of(revisions, surveys, =)) GROUP BY 1
)
SELECT batch AS datalog, n_rows, failed_columns IS NULL AS released, failed_columns,
    coalesce(s.n, 0) AS n_surveys, coalesce(r.n, 0) AS n_revisions
FROM batches
LEFT JOIN published_surveys s ON s.datalog IS NOT DISTINCT FROM batch
LEFT JOIN published_revisions r ON r.datalog = batch
