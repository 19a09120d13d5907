WITH cells AS (
    SELECT batch_month, column_name, json_type(doc, column_name) AS kind, json_extract_string(doc, column_name) AS value
    FROM (
        SELECT @start_of('month', datalog) AS batch_month, to_json(raw_surveys) AS doc,
            unnest(json_keys(doc)) AS column_name
        FROM raw_surveys
    )
), types AS (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE raw_surveys))
SELECT batch_month, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS n_blank,
    CASE WHEN is_text THEN max(length(value))::INT END AS max_length
FROM cells JOIN types USING (column_name) GROUP BY batch_month, column_name, is_text
