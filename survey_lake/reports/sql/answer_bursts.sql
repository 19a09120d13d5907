WITH served AS (
    SELECT employee_id AS owner, rating_dateTime AS happened_at, rating_value, customer_id
    FROM @answers WHERE employee_id IS NOT NULL AND rating_dateTime IS NOT NULL
)
SELECT owner AS employee_id, min(happened_at) AS started_at, max(happened_at) AS ended_at, count(*) AS n_answers,
    count(*) FILTER (rating_value = 10) AS n_tens, count(DISTINCT customer_id) AS n_customers
FROM @with_runs(served, 10) GROUP BY owner, run HAVING count(*) >= 3
