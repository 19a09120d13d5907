SELECT @day(datalog) AS batch_date, 1::BIGINT AS n_files, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    count(DISTINCT to_json(raw_surveys)) AS n_distinct_rows
FROM raw_surveys GROUP BY 1
