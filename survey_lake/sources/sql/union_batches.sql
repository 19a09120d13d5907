WITH objects AS (
    SELECT 'landing' AS origin, doc FROM @landed
    UNION ALL
    SELECT 'api', unnest(@elements(doc, 'records')) FROM (SELECT @object(body) AS doc FROM api_pages WHERE status = 200)
)
SELECT 'docs' AS origin, delivery_id, id, datalog, rating.value AS rating_value,
    NULL::VARCHAR AS channel, NULL::BIGINT AS rating_effort
FROM survey_docs
UNION ALL
SELECT origin, NULL, @integer(doc, 'id'), @text(doc, 'datalog'), @integer(doc, 'rating.value'),
    @text(doc, 'channel'), @integer(doc, 'rating.effort')
FROM objects WHERE json_type(doc) = 'OBJECT'
