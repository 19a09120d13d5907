WITH landed AS @landed
SELECT * FROM @flat_revisions(landed)
