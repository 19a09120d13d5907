WITH landed AS @landed, deliveries AS @flat_surveys(landed)
SELECT * FROM @latest(deliveries)
