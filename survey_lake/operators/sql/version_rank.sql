SELECT id, rating_lastUpdate, datalog, rating_value, @recency(id) AS version_rank,
    count(*) OVER (PARTITION BY id) AS n_versions
FROM raw_surveys
