SELECT * FROM raw_surveys
