SELECT DISTINCT * FROM raw_surveys
