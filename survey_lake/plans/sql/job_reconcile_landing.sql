WITH windows AS @next_windows,
days AS (
    SELECT feed_id, @millis(run_at) AS datalog, date_from + CAST(unnest(range(date_to - date_from + 1)) AS INT) AS day
    FROM @judged(windows) WHERE ok
)
SELECT feed_id, day, day AS through, datalog, count(doc) AS n_promised, count(doc) AS n_found, 'intact' AS status
FROM days LEFT JOIN @records USING (feed_id, day)
GROUP BY feed_id, day, datalog
