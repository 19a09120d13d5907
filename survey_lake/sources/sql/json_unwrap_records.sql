WITH sound AS (
    SELECT response_id, regexp_extract_all(body, '"(?:[^"\\]|\\.)*"|[\[\]{},:]|[^"\s\[\]{},:]+') AS tokens
    FROM (SELECT *, @object(body) AS doc FROM api_pages WHERE status = 200)
    WHERE len(list_filter(@elements(doc, 'records'), lambda record: json_type(record) IS DISTINCT FROM 'OBJECT')) = 0
), depths AS (
    SELECT *,
        sum(CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END) OVER in_order
            + CASE WHEN token IN ('}', ']') THEN 1 ELSE 0 END AS depth,
        CASE WHEN token = '[' AND lag(token) OVER in_order = ':' THEN lag(token, 2) OVER in_order END AS field
    FROM (SELECT response_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM sound)
    WINDOW in_order AS (PARTITION BY response_id ORDER BY place)
), members AS (
    SELECT *,
        max(place) FILTER (depth = 2 AND token IN ('{', '[')) OVER in_order AS member,
        max(place) FILTER (depth = 3 AND token = '{') OVER in_order AS element,
        max(place) FILTER (depth = 2 AND (field ->> '$') = 'records') OVER (PARTITION BY response_id) AS listed
    FROM depths
    WINDOW in_order AS (PARTITION BY response_id ORDER BY place)
)
SELECT response_id, feed_id, day, page,
    CAST(row_number() OVER (PARTITION BY response_id ORDER BY element) AS INT) AS position,
    string_agg(token, '' ORDER BY place) AS record
FROM members JOIN api_pages USING (response_id)
WHERE member = listed AND depth >= 3
GROUP BY response_id, feed_id, day, page, element
