SELECT feed_id, CASE WHEN date_from <= date_to THEN strftime(date_to, '%Y-%m-%d') ELSE content END AS content
FROM @next_windows WHERE content IS NOT NULL
