SELECT feed_id, content, "cursor" FROM @feeds WHERE content IS NOT NULL
