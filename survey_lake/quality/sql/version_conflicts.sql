WITH versions AS (
    SELECT id, rating_lastUpdate, datalog, count(*) AS n_rows, list(DISTINCT to_json(raw_surveys)) AS variants,
        row_number() OVER (PARTITION BY id ORDER BY rating_lastUpdate DESC, datalog DESC) = 1 AS is_current
    FROM raw_surveys WHERE id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT id, rating_lastUpdate, datalog, n_rows, len(variants) AS n_variants,
    array_to_string(list_filter(
        json_keys(variants[1]),
        lambda name: len(list_distinct(list_transform(variants, lambda row: json_extract(row, name)::VARCHAR))) > 1
    ), ',') AS differing,
    is_current
FROM versions WHERE len(variants) > 1
