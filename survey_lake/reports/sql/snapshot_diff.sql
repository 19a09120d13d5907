WITH early AS (SELECT * FROM raw_surveys WHERE datalog < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
past AS (SELECT * EXCLUDE (datalog) FROM @latest(early)),
present AS (SELECT * EXCLUDE (datalog) FROM @surveys)
SELECT present.id, CASE WHEN past.id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
    CASE WHEN past.id IS NOT NULL THEN array_to_string(@differing(past, present), ',') END AS changed_columns,
    past.rating_value AS old_rating, present.rating_value AS new_rating
FROM present LEFT JOIN past ON past.id = present.id
WHERE past.id IS NULL OR to_json(past) != to_json(present)
