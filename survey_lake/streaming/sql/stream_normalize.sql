SELECT @integer(doc, 'id') AS id, @time(doc, 'rating.lastUpdate') AS rating_lastUpdate,
    @time(doc, 'datalog') AS datalog,
    count(*) AS n_surveys, coalesce(sum(len(@elements(doc, 'revisions'))), 0)::BIGINT AS n_revisions
FROM @landed GROUP BY 1, 2, 3
