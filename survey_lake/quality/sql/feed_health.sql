WITH calendar AS (
    SELECT feed_id, "cursor" + unnest(range(today - "cursor" + 1))::INT AS day FROM @feeds WHERE "cursor" <= today
), pages AS (
    SELECT feed_id, day, page, a.page IS NOT NULL AS answered, len(s.records) AS n_records
    FROM calendar CROSS JOIN (SELECT unnest(range(1, 25)) AS page)
    LEFT JOIN @answered_pages a USING (feed_id, day, page)
    LEFT JOIN @sound_pages s USING (feed_id, day, page)
), days AS (
    SELECT feed_id, day, coalesce(
        arg_min(CASE WHEN n_records = 0 THEN 'complete' WHEN answered THEN 'malformed' ELSE 'unanswered' END, page)
            FILTER (coalesce(n_records, 0) = 0),
        'endless'
    ) AS outcome
    FROM pages GROUP BY 1, 2
), blocks AS (
    SELECT feed_id, arg_min(outcome, day) AS outcome, min(day) AS blocked_on, count(*) AS n_days
    FROM days WHERE outcome != 'complete' GROUP BY 1
), waiting AS (SELECT feed_id, count(*) AS n FROM calendar JOIN @records USING (feed_id, day) GROUP BY 1)
SELECT feed_id, (today - "cursor")::INT AS days_behind,
    CASE WHEN "cursor" IS NULL THEN 'bad_cursor' WHEN "cursor" > today THEN 'reversed_window' ELSE outcome END
        AS blocked_by,
    blocked_on, coalesce(n_days, 0) AS n_incomplete_days, coalesce(n, 0) AS n_waiting
FROM @feeds LEFT JOIN blocks USING (feed_id) LEFT JOIN waiting USING (feed_id)
