SELECT line_id, file_name, @integer(doc, 'id') AS id,
    CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN doc IS NULL THEN 'broken'
        WHEN @integer(doc, 'id') IS NULL THEN 'no_id'
        WHEN @time(doc, 'datalog') IS NULL THEN 'no_datalog'
        WHEN @time(doc, 'rating.lastUpdate') IS NULL THEN 'no_update_time'
        WHEN @text(doc, 'rating.value') IS NOT NULL
            AND coalesce(@integer(doc, 'rating.value'), -1) NOT BETWEEN 0 AND 10 THEN 'bad_rating'
        ELSE 'ok'
    END AS verdict
FROM (SELECT *, @object(line) AS doc FROM landing_lines)
