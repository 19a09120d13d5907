WITH fields AS (
    SELECT 'integer' AS kind, unnest([
        'id', 'amount', 'externalId', 'transactionId', 'customer.id', 'customer.cpf', 'employee.id', 'store.id',
        'store.externalId', 'extras.mes', 'rating.value'
    ]) AS field
    UNION ALL SELECT 'flag', 'reversed'
    UNION ALL SELECT 'time', unnest(['datalog', 'timestamp', 'rating.dateTime', 'rating.lastUpdate'])
), present AS (
    SELECT file_name, line_id, field,
        CASE kind
            WHEN 'integer' THEN @integer(doc, field) IS NULL
            WHEN 'flag' THEN @flag(doc, field) IS NULL
            ELSE @time(doc, field) IS NULL
        END AS lost
    FROM @landed, fields WHERE @text(doc, field) IS NOT NULL
)
SELECT file_name, field, count(*) AS n_present, count(*) FILTER (lost) AS n_lost,
    min(line_id) FILTER (lost) AS first_line_id
FROM present GROUP BY ALL
