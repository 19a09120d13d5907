WITH batches AS (
    SELECT id, datalog, count(*) AS n, coalesce(max(rating_lastUpdate), '-infinity') AS updated
    FROM raw_surveys WHERE id IS NOT NULL AND datalog IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT *, max(updated) OVER (
        PARTITION BY id ORDER BY datalog ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS known
    FROM batches
)
SELECT datalog, sum(n)::BIGINT AS n_rows, count(*) FILTER (known IS NULL) AS n_new,
    count(*) FILTER (updated > known) AS n_edited, count(*) FILTER (updated = known) AS n_refetched,
    count(*) FILTER (updated < known) AS n_stale
FROM compared GROUP BY datalog
