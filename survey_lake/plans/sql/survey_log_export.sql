WITH entries AS (
    SELECT satisfaction_survey_id AS id, @time_text(revisions_dateTime) AS revised_at,
        revisions_callOperator AS operator,
        revisions_history_rating_old AS rating_old, revisions_history_rating_new AS rating_new
    FROM @revisions
), logs AS (
    SELECT id, list(
        struct_pack(revised_at, operator, rating_old, rating_new)
        ORDER BY revised_at NULLS FIRST, operator NULLS FIRST, rating_old NULLS FIRST, rating_new NULLS FIRST
    ) AS log
    FROM entries GROUP BY id
)
SELECT id, store_id, rating_value, coalesce(len(log), 0) AS n_revisions, coalesce(log, []) AS log
FROM @surveys LEFT JOIN logs USING (id)
