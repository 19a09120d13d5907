SELECT * FROM (
    SELECT satisfaction_survey_id AS id, @time_text(revisions_dateTime) AS revised_at,
        revisions_callOperator AS operator,
        unnest(['comment', 'commentType', 'rating', 'reversed']) AS field,
        unnest([
            revisions_history_comment_old, revisions_history_commentType_old,
            revisions_history_rating_old, revisions_history_reversed_old
        ]) AS old_value,
        unnest([
            revisions_history_comment_new, revisions_history_commentType_new,
            revisions_history_rating_new, revisions_history_reversed_new
        ]) AS new_value
    FROM @revisions
)
WHERE old_value IS DISTINCT FROM new_value
