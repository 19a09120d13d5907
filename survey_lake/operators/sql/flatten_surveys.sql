WITH documents AS @documents
SELECT * FROM @flat_surveys(documents)
