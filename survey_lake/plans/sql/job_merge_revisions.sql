WITH documents AS @documents,
deliveries AS (SELECT * FROM raw_surveys UNION ALL SELECT * FROM @flat_surveys(documents)),
candidates AS (SELECT * FROM @revisions UNION ALL SELECT * FROM @flat_revisions(documents))
SELECT DISTINCT * FROM @logs_of(candidates, deliveries, =)
