WITH worked AS (
    SELECT *, @time_text(revisions_dateTime) AS revised_at,
        @rating_text(revisions_history_rating_new) - @rating_text(revisions_history_rating_old) AS change
    FROM @revisions
)
SELECT @label(revisions_callOperator) AS operator, @start_of('month', revised_at) AS month, count(*) AS n_revisions,
    count(DISTINCT satisfaction_survey_id) AS n_surveys,
    count(*) FILTER (
        revisions_history_reversed_new = 'true' AND revisions_history_reversed_old IS DISTINCT FROM 'true'
    ) AS n_reversals,
    count(change) AS n_rerated, avg(change) AS mean_change
FROM worked GROUP BY 1, 2
