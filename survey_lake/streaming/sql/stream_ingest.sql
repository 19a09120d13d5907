WITH reached AS (
    SELECT feed_id, day FROM @feeds JOIN @complete_days USING (feed_id)
    WHERE day BETWEEN "cursor" AND today
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY day) = day - "cursor" + 1
)
SELECT DISTINCT feed_id, day, @integer(doc, 'id') AS id, @text(doc, 'rating.lastUpdate') AS last_update
FROM reached JOIN @records USING (feed_id, day)
