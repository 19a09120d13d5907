SELECT feed_id, "cursor" - 1 AS date_from, CASE WHEN "cursor" IS NOT NULL THEN least("cursor" + 4, today) END AS date_to
FROM @feeds
