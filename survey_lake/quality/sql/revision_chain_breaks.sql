WITH elements AS (
    SELECT id, rating.value::VARCHAR AS rating_now, generate_subscripts(revisions, 1)::INT AS position,
        unnest(revisions) AS element
    FROM @current_documents
), changes AS (
    SELECT id, rating_now, position, element.history.rating.old AS old_rating, element.history.rating.new AS new_rating
    FROM elements WHERE element.history.rating.new IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, to_json(element) ORDER BY position) = 1
), checks AS (
    SELECT id, position, 'gap' AS kind, lag(new_rating) OVER (PARTITION BY id ORDER BY position) AS expected,
        old_rating AS found
    FROM changes
    UNION ALL
    SELECT id, position, 'final', new_rating, rating_now FROM changes
    QUALIFY position = max(position) OVER (PARTITION BY id)
)
SELECT * FROM checks WHERE expected IS NOT NULL AND expected IS DISTINCT FROM found
