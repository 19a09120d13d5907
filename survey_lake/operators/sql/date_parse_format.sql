SELECT feed_id, "cursor", strftime("cursor", '%Y-%m-%d') AS cursor_text FROM @feeds
