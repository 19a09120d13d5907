-- @day(time): the UTC date of a timestamp
CAST($time AT TIME ZONE 'UTC' AS DATE)

-- @start_of(unit, time): the first day of a timestamp's UTC week, month or quarter
CAST(date_trunc($unit, $time AT TIME ZONE 'UTC') AS DATE)

-- @business_day(time): the date three hours behind UTC
CAST(($time AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE)

-- @millis(time): a timestamp cut to milliseconds
date_trunc('millisecond', $time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'

-- @time_text(text): ISO text as a timestamp, null if unreadable
CASE
    WHEN regexp_full_match(trim($text, ' '), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN try_cast(trim($text, ' ') AS TIMESTAMP) AT TIME ZONE 'UTC'
    WHEN regexp_full_match(trim($text, ' '), '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(trim($text, ' ') AS TIMESTAMPTZ)
END

-- @label(text): trimmed and lower-cased, null if blank
nullif(lower(trim($text, ' ')), '')

-- @labels(motives): the distinct labels of a list of motives
coalesce(list_distinct(list_transform($motives, lambda motive: @label(motive.description))), [])

-- @email(text): a usable e-mail address
CASE WHEN contains($text, chr(64)) THEN lower(trim($text, ' ')) END

-- @phone(text): the digits of a usable phone number
CASE WHEN regexp_matches($text, '[1-9]') THEN regexp_replace($text, '[^0-9]', '', 'g') END

-- @rating_text(text): a rating in a revision, as a number
CASE WHEN $text IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10') THEN try_cast($text AS BIGINT) END

-- @rating_class: the class of an answer
CASE WHEN rating_value >= 9 THEN 'promoter' WHEN rating_value >= 7 THEN 'passive' ELSE 'detractor' END

-- @points: an answer's contribution to the score
CASE WHEN rating_value >= 9 THEN 100 WHEN rating_value <= 6 THEN -100 ELSE 0 END

-- @score: the net promoter score of a group of answers
sum(@points) / count(*)

-- @object(text): the text if it is one JSON object, else null
CASE WHEN json_valid($text) THEN CASE WHEN json_type($text) = 'OBJECT' THEN $text END END

-- @text(doc, path): a text field of a JSON object
json_extract_string($doc, '$.' || $path)

-- @integer(doc, path): an integer field of a JSON object
CASE WHEN json_type($doc, '$.' || $path) IN ('BIGINT', 'UBIGINT') THEN try_cast(@text($doc, $path) AS BIGINT) END

-- @digits(doc, path): an integer of any size, or a string of digits, in a JSON object, as text
CASE WHEN regexp_full_match(json_extract($doc, '$.' || $path), '-?[0-9]+|"[0-9]+"') THEN @text($doc, $path) END

-- @flag(doc, path): a boolean field of a JSON object
CASE WHEN json_type($doc, '$.' || $path) = 'BOOLEAN' THEN @text($doc, $path) = 'true' END

-- @time(doc, path): a time field of a JSON object
list_transform([@text($doc, $path)], lambda written: @time_text(written))[1]

-- @elements(doc, path): the elements of a list in a JSON object, null if it is no list
CASE WHEN json_type($doc, '$.' || $path) = 'ARRAY' THEN json_extract($doc, '$.' || $path || '[*]') END

-- @list_text(doc, path, leaf): one text of each element of a list in a JSON object, as list text
CASE WHEN json_type($doc, '$.' || $path) = 'ARRAY' THEN '[' || coalesce(array_to_string(
    list_transform(@elements($doc, $path), lambda item: coalesce(json_extract_string(item, $leaf), 'null')), ', '
), '') || ']' END

-- @landed: the non-blank landed lines; doc is null for a broken one
SELECT line_id, file_name, @object(line) AS doc FROM landing_lines WHERE trim(line, ' ') != ''

-- @documents: the nested documents as JSON
SELECT delivery_id, to_json(survey_docs) AS doc FROM survey_docs

-- @flat_surveys(docs): the survey rows of JSON documents
SELECT
    @integer(doc, 'id') AS id,
    @integer(doc, 'amount') AS amount,
    @time(doc, 'datalog') AS datalog,
    @integer(doc, 'externalId') AS externalId,
    @text(doc, 'journey') AS journey,
    @flag(doc, 'reversed') AS reversed,
    @time(doc, 'timestamp') AS "timestamp",
    @integer(doc, 'transactionId') AS transactionId,
    @text(doc, 'type') AS "type",
    @integer(doc, 'store.id') AS store_id,
    @integer(doc, 'store.externalId') AS store_external_id,
    @text(doc, 'store.name') AS store_name,
    @integer(doc, 'customer.id') AS customer_id,
    @integer(doc, 'customer.cpf') AS customer_cpf,
    @text(doc, 'customer.email') AS customer_email,
    @text(doc, 'customer.name') AS customer_name,
    @text(doc, 'customer.phone') AS customer_phone,
    @integer(doc, 'employee.id') AS employee_id,
    @text(doc, 'employee.externalId') AS employee_external_id,
    @text(doc, 'employee.name') AS employee_name,
    @text(doc, 'extras.description') AS extras_description,
    @integer(doc, 'extras.mes') AS extras_mes,
    @text(doc, 'rating.comment') AS rating_comment,
    @time(doc, 'rating.dateTime') AS rating_dateTime,
    @time(doc, 'rating.lastUpdate') AS rating_lastUpdate,
    @text(doc, 'rating.source') AS rating_source,
    @integer(doc, 'rating.value') AS rating_value,
    @list_text(doc, 'rating.motives.negative', '$.description') AS rating_motives_negative_description,
    @list_text(doc, 'rating.motives.positive', '$.description') AS rating_motives_positive_description
FROM $docs

-- @flat_revisions(docs): the revision rows of JSON documents
SELECT
    @integer(doc, 'id') AS satisfaction_survey_id,
    @time(doc, 'datalog') AS satisfaction_survey_datalog,
    @time(doc, 'rating.lastUpdate') AS satisfaction_survey_rating_lastUpdate,
    @text(revision, 'callOperator') AS revisions_callOperator,
    @text(revision, 'dateTime') AS revisions_dateTime,
    @text(revision, 'history.comment.new') AS revisions_history_comment_new,
    @text(revision, 'history.comment.old') AS revisions_history_comment_old,
    @text(revision, 'history.commentType.new') AS revisions_history_commentType_new,
    @text(revision, 'history.commentType.old') AS revisions_history_commentType_old,
    @text(revision, 'history.rating.new') AS revisions_history_rating_new,
    @text(revision, 'history.rating.old') AS revisions_history_rating_old,
    @text(revision, 'history.reversed.new') AS revisions_history_reversed_new,
    @text(revision, 'history.reversed.old') AS revisions_history_reversed_old,
    @list_text(revision, 'history.motives.positive', '$') AS revisions_history_motives_positive,
    @list_text(revision, 'history.motives.negative', '$.description') AS revisions_history_motives_negative_description
FROM (SELECT doc, unnest(@elements(doc, 'revisions')) AS revision FROM $docs)

-- @recency(group): a delivery's number in its group, newest first; DuckDB sorts nulls last
row_number() OVER (
    PARTITION BY $group
    ORDER BY rating_lastUpdate DESC, datalog DESC, amount DESC, externalId DESC, journey DESC, reversed DESC,
        "timestamp" DESC, transactionId DESC, "type" DESC, store_id DESC, store_external_id DESC, store_name DESC,
        customer_id DESC, customer_cpf DESC, customer_email DESC, customer_name DESC, customer_phone DESC,
        employee_id DESC, employee_external_id DESC, employee_name DESC, extras_description DESC, extras_mes DESC,
        rating_comment DESC, rating_dateTime DESC, rating_source DESC, rating_value DESC,
        rating_motives_negative_description DESC, rating_motives_positive_description DESC
)

-- @latest(deliveries): the latest delivery of each survey, null being one id
SELECT * FROM $deliveries QUALIFY @recency(id) = 1

-- @surveys: the current surveys that have an id
SELECT * FROM @latest(raw_surveys) WHERE id IS NOT NULL

-- @answers: the current surveys with a rating on the scale
SELECT * FROM @surveys WHERE rating_value BETWEEN 0 AND 10

-- @logs_of(revisions, deliveries, equals): the revisions of each survey's latest version, repeats included
SELECT r.* FROM $revisions r JOIN @latest($deliveries) s
    ON r.satisfaction_survey_id $equals s.id
    AND r.satisfaction_survey_rating_lastUpdate $equals s.rating_lastUpdate
    AND r.satisfaction_survey_datalog $equals s.datalog

-- @revisions: the current revisions
SELECT DISTINCT * FROM @logs_of(raw_revisions, raw_surveys, =)

-- @current_documents: the latest nested document of each survey that has an id
SELECT * FROM survey_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY @time_text(rating.lastUpdate) DESC, @time_text(datalog) DESC, delivery_id DESC
) = 1

-- @differing(a, b): the names of the fields in which two rows differ, in table order
list_filter(json_keys(to_json($a)), lambda name: json_extract(to_json($a), name) != json_extract(to_json($b), name))

-- @cases: the answered surveys that were ever rated badly, and their first contact
SELECT s.id, s.store_id, s.rating_value, s.rating_dateTime AS opened,
    min(r.revised_at) FILTER (r.revised_at >= s.rating_dateTime) AS contacted
FROM @surveys s
LEFT JOIN (SELECT satisfaction_survey_id AS id, @time_text(revisions_dateTime) AS revised_at FROM @revisions) r
    USING (id)
WHERE s.rating_dateTime IS NOT NULL AND s.id IN (SELECT id FROM raw_surveys WHERE rating_value BETWEEN 0 AND 6)
GROUP BY ALL

-- @feeds: each feed's cursor and today
SELECT feed_id, content, run_at, @business_day(run_at) AS today,
    CASE WHEN regexp_matches(content, '^\d{4}-\d\d-\d\d($|[|\r\n])')
        THEN try_cast(left(content, 10) AS DATE) END AS "cursor"
FROM feed_cursors

-- @answered_pages: each page's answer, and its records if it holds a list
SELECT feed_id, day, page, @elements(doc, 'records') AS records
FROM (
    SELECT feed_id, day, page, @object(body) AS doc FROM api_pages WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY feed_id, day, page ORDER BY attempt, response_id) = 1
)

-- @sound_pages: the answers that hold a list of objects
SELECT * FROM @answered_pages
WHERE page >= 1 AND len(list_filter(records, lambda record: json_type(record) IS DISTINCT FROM 'OBJECT')) = 0

-- @complete_days: the days that can be read to their end, and the empty page that ends them
SELECT feed_id, day, last_page
FROM (SELECT feed_id, day, min(page) AS last_page FROM @sound_pages WHERE len(records) = 0 GROUP BY ALL)
JOIN @sound_pages USING (feed_id, day)
WHERE page <= last_page AND last_page <= 24
GROUP BY ALL HAVING count(*) = last_page

-- @records: the records of the complete days
SELECT feed_id, day, page, CAST(generate_subscripts(records, 1) AS INT) AS position, unnest(records) AS doc
FROM @sound_pages JOIN @complete_days USING (feed_id, day)
WHERE page < last_page

-- @judged(windows): date windows, and whether each can be fetched whole
SELECT w.*, coalesce(w.date_from <= w.date_to AND w.date_to - w.date_from + 1 = (
    SELECT count(*) FROM @complete_days d WHERE d.feed_id = w.feed_id AND d.day BETWEEN w.date_from AND w.date_to
), false) AS ok
FROM $windows w

-- @next_windows: each feed's next date window
SELECT *, "cursor" AS date_from, CASE WHEN "cursor" IS NOT NULL THEN least("cursor" + 5, today) END AS date_to
FROM @feeds

-- @with_runs(times, gap): events of one key, numbered by the run without long gaps that they are in
SELECT *, sum(starts) OVER (PARTITION BY owner ORDER BY happened_at) AS run
FROM (
    SELECT *, epoch_us(happened_at) - lag(epoch_us(happened_at)) OVER (PARTITION BY owner ORDER BY happened_at) AS idle,
        CASE WHEN idle <= $gap * 60000000::BIGINT THEN 0 ELSE 1 END AS starts
    FROM $times
)
