WITH originals AS (
    SELECT satisfaction_survey_id AS id, @rating_text(revisions_history_rating_old) AS original
    FROM @revisions WHERE original IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY @time_text(revisions_dateTime) NULLS LAST, original) = 1
)
SELECT coalesce(original, rating_value) AS original_rating, rating_value AS current_rating, count(*) AS n_surveys,
    count(*) FILTER (reversed) AS n_reversed, count(*) / sum(count(*)) OVER (PARTITION BY original_rating) AS share
FROM @answers LEFT JOIN originals USING (id) GROUP BY 1, 2
