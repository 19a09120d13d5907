WITH planned AS (
    SELECT feed_id, today, "cursor", unnest(range(greatest(coalesce((today - "cursor" + 4) // 5, 1), 1)))::INT AS done
    FROM @feeds
), windows AS (
    SELECT feed_id, done + 1 AS run_no, "cursor" + 5 * done AS date_from,
        CASE WHEN "cursor" IS NOT NULL THEN least("cursor" + 5 * done + 5, today) END AS date_to
    FROM planned
), runs AS (
    SELECT * FROM @judged(windows)
    QUALIFY count(*) FILTER (NOT ok) OVER (PARTITION BY feed_id ORDER BY run_no) <= CASE WHEN ok THEN 0 ELSE 1 END
)
SELECT w.feed_id, run_no, date_from, date_to, ok, count(doc) AS n_landed
FROM runs w
LEFT JOIN (SELECT * FROM @records) r ON ok AND r.feed_id = w.feed_id AND r.day BETWEEN date_from AND date_to
GROUP BY ALL
