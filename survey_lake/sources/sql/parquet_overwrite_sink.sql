SELECT DISTINCT * FROM raw_revisions
