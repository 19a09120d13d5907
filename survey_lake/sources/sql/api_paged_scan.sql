SELECT feed_id, day, page, position, @integer(doc, 'id') AS id, @integer(doc, 'amount') AS amount,
    @integer(doc, 'rating.value') AS rating_value, @text(doc, 'rating.comment') AS comment,
    @text(doc, 'rating.lastUpdate') AS last_update
FROM @records
