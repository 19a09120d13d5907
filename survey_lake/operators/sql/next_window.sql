SELECT feed_id, date_from, date_to FROM @next_windows
