WITH days AS (SELECT @day(datalog) AS day, count(*) AS n FROM raw_surveys WHERE datalog IS NOT NULL GROUP BY 1)
SELECT earlier.day + 1 AS gap_start, later.day - 1 AS gap_end, (later.day - earlier.day - 1)::INT AS n_days,
    earlier.n AS n_rows_before, later.n AS n_rows_after
FROM days earlier JOIN days later ON later.day = (SELECT min(day) FROM days WHERE day > earlier.day)
WHERE later.day > earlier.day + 1
