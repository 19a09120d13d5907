SELECT delivery_id,
    @list_text(doc, 'rating.motives.negative', '$.description') AS negative,
    @list_text(doc, 'rating.motives.positive', '$.description') AS positive
FROM @documents
