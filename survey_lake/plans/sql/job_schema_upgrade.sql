SELECT 'history' AS origin, id, datalog, amount::DECIMAL(38, 2) AS amount,
    transactionId::DECIMAL(38, 0) AS transactionId, customer_cpf, rating_value,
    NULL::VARCHAR AS channel, NULL::BIGINT AS rating_effort
FROM raw_surveys
UNION ALL
SELECT 'landing', try_cast(@digits(doc, 'id') AS BIGINT), @time(doc, 'datalog'),
    try_cast(CASE WHEN json_type(doc, '$.amount') = 'DOUBLE' THEN @text(doc, 'amount') ELSE @digits(doc, 'amount') END
        AS DECIMAL(38, 2)),
    try_cast(@digits(doc, 'transactionId') AS DECIMAL(38, 0)),
    try_cast(@digits(doc, 'customer.cpf') AS BIGINT), try_cast(@digits(doc, 'rating.value') AS BIGINT),
    @text(doc, 'channel'), try_cast(@digits(doc, 'rating.effort') AS BIGINT)
FROM @landed
