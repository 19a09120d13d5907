SELECT id, "timestamp", ahead // 100 + 1 AS page, CAST(ahead % 100 + 1 AS INT) AS position
FROM (SELECT *, row_number() OVER (ORDER BY "timestamp" NULLS LAST, id) - 1 AS ahead FROM @surveys)
