SELECT @time(doc, 'datalog') AS datalog, count(*) AS n_rows, count(DISTINCT @integer(doc, 'id')) AS n_ids,
    count(DISTINCT file_name) AS n_files
FROM @landed GROUP BY 1
