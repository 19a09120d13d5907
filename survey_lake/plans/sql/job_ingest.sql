WITH windows AS @next_windows
SELECT w.feed_id, date_from, date_to, ok, count(doc) AS n_landed, count(DISTINCT @integer(doc, 'id')) AS n_ids,
    CASE WHEN ok THEN strftime(date_to, '%Y-%m-%d') ELSE content END AS content_after
FROM @judged(windows) w
LEFT JOIN (SELECT * FROM @records) r ON ok AND r.feed_id = w.feed_id AND r.day BETWEEN date_from AND date_to
GROUP BY w.feed_id, date_from, date_to, ok, content
