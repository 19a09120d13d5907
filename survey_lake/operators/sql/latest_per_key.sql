SELECT * FROM @latest(raw_surveys)
