WITH RECURSIVE known AS (
    SELECT list(DISTINCT lower(trim(motive.description, ' '))) AS motives
    FROM (SELECT unnest(list_concat(rating.motives.negative, rating.motives.positive)) AS motive FROM survey_docs)
    WHERE motive.description IS NOT NULL
), texts AS (
    SELECT id, unnest(['negative', 'positive']) AS polarity,
        unnest([rating_motives_negative_description, rating_motives_positive_description]) AS listed
    FROM @surveys
), taken AS (
    SELECT id, polarity, 0 AS position, NULL::VARCHAR AS run, NULL::BOOLEAN AS is_known,
        string_split(listed[2:-2], ', ') AS rest
    FROM texts WHERE listed LIKE '[%]' AND listed != '[]'
    UNION ALL
    SELECT id, polarity, position + 1, array_to_string(rest[:coalesce(n, 1)], ', '), n IS NOT NULL,
        rest[coalesce(n, 1) + 1:]
    FROM (
        SELECT taken.*, list_max(list_filter(
            range(1, len(rest) + 1), lambda n: list_contains(motives, lower(trim(array_to_string(rest[:n], ', '), ' ')))
        )) AS n
        FROM taken, known WHERE len(rest) > 0
    )
)
SELECT id, polarity, position, nullif(run, 'null') AS motive, is_known AS known FROM taken WHERE position > 0
