SELECT delivery_id,
    list_transform(rating.motives.negative, lambda motive: motive.description) AS negative,
    list_transform(rating.motives.positive, lambda motive: motive.description) AS positive
FROM survey_docs
