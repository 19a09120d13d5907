WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark
), counts AS (
    SELECT doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ) GROUP BY ALL
), postings AS (
    SELECT doc_id, term, tf, sum(tf) OVER (PARTITION BY doc_id) AS length, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT doc_id) OVER () AS n_documents, sum(tf) OVER () AS total_length
    FROM counts WHERE doc_id IS NOT NULL
), scores AS (
    SELECT asked.item_id, postings.doc_id, sum(
        asked.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (25 + 75 * length * n_documents // total_length)))
    )::BIGINT AS score
    FROM counts asked JOIN postings USING (term)
    WHERE asked.doc_id IS NULL GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
