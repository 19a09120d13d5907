SELECT feed_id, day, page, @integer(doc, 'id') AS id, @millis(run_at) AS datalog
FROM @records JOIN feed_cursors USING (feed_id)
