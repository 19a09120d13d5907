SELECT delivery_id, @time_text(datalog) AS fetched_at, @time_text("timestamp") AS purchased_at,
    @time_text(rating.dateTime) AS answered_at, @time_text(rating.lastUpdate) AS updated_at
FROM survey_docs
