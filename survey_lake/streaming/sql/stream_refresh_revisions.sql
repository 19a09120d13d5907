WITH landed AS @landed, deliveries AS @flat_surveys(landed), elements AS @flat_revisions(landed)
SELECT DISTINCT * FROM @logs_of(elements, deliveries, =)
