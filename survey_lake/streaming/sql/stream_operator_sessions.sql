WITH actions AS (
    SELECT DISTINCT @label(revisions_callOperator) AS owner, satisfaction_survey_id AS id,
        @time_text(revisions_dateTime) AS happened_at
    FROM raw_revisions
    WHERE owner IS NOT NULL AND id IS NOT NULL AND happened_at IS NOT NULL
)
SELECT owner AS operator, min(happened_at) AS started_at, max(happened_at) AS ended_at, count(*) AS n_actions,
    count(DISTINCT id) AS n_surveys
FROM @with_runs(actions, 30) GROUP BY owner, run
