SELECT feed_id, run_at, today FROM @feeds
