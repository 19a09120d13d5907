WITH clocks AS (
    SELECT feed_id, "cursor", run_no, run_at + to_minutes(run_no) AS clock FROM @feeds, range(2) runs(run_no)
), windows AS (
    SELECT *, "cursor" AS date_from, least("cursor" + 5, @business_day(clock)) AS date_to FROM clocks
), runs AS @judged(windows),
stored AS (
    SELECT feed_id, CASE WHEN ok THEN date_to ELSE "cursor" END AS stored_cursor FROM runs WHERE run_no = 1
)
SELECT feed_id, @integer(doc, 'id') AS id, count(*) AS n_deliveries, count(DISTINCT clock) AS n_batches,
    max(@millis(clock)) AS last_datalog, stored_cursor
FROM runs JOIN @records USING (feed_id) JOIN stored USING (feed_id)
WHERE ok AND day BETWEEN date_from AND date_to
GROUP BY ALL
