WITH held AS (
    SELECT 'raw_surveys' AS table_name, id, customer_id, greatest("timestamp", rating_dateTime) AS seen,
        list_count([customer_id::VARCHAR, customer_cpf::VARCHAR, customer_email, customer_name, customer_phone,
            rating_comment]) AS n
    FROM raw_surveys
    UNION ALL
    SELECT 'raw_revisions', satisfaction_survey_id, NULL, NULL,
        list_count([revisions_history_comment_new, revisions_history_comment_old])
    FROM raw_revisions
    UNION ALL
    SELECT 'survey_docs', id, customer.id, greatest(@time_text("timestamp"), @time_text(rating.dateTime)),
        list_count([customer.id::VARCHAR, customer.cpf::VARCHAR, customer.email, customer.name, customer.phone,
            rating.comment]
            || coalesce(flatten([[r.history.comment.new, r.history.comment.old] FOR r IN revisions]), []))
    FROM survey_docs
), expired AS (
    SELECT customer_id FROM held WHERE customer_id IS NOT NULL GROUP BY 1
    HAVING (max(seen) >= TIMESTAMPTZ '2024-05-01 00:00:00+00') IS NOT TRUE
), affected AS (SELECT id FROM held WHERE customer_id IN (FROM expired))
SELECT table_name, id, count(*) AS n_rows,
    sum(CASE WHEN customer_id IN (FROM expired) OR customer_id IS NULL AND id IN (FROM affected) THEN 0 ELSE n END
    )::BIGINT AS n_personal
FROM held GROUP BY 1, 2
