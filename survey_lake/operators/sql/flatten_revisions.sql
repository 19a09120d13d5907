WITH documents AS @documents
SELECT * FROM @flat_revisions(documents)
