WITH documents AS @documents,
deliveries AS (SELECT * FROM raw_surveys UNION ALL SELECT * FROM @flat_surveys(documents)),
merged AS @latest(deliveries),
stored AS (SELECT id, to_json(s) AS content FROM @latest(raw_surveys) s)
SELECT merged.*,
    CASE WHEN content IS NULL THEN 'inserted' WHEN content = to_json(merged) THEN 'unchanged'
        ELSE 'updated' END AS action
FROM merged LEFT JOIN stored ON merged.id IS NOT DISTINCT FROM stored.id
