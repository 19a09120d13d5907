WITH landed AS @landed
SELECT * FROM @flat_surveys(landed)
