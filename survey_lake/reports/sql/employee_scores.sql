WITH served AS (
    SELECT store_id, employee_id, @points AS points FROM @answers WHERE store_id IS NOT NULL AND employee_id IS NOT NULL
), staff AS (
    SELECT store_id, employee_id, count(*) AS n_answers, sum(points) / count(*) AS score FROM served GROUP BY 1, 2
)
SELECT e.store_id, e.employee_id, n_answers, score, count(points) AS n_peer_answers, avg(points) AS peer_score,
    (rank() OVER (PARTITION BY e.store_id ORDER BY score DESC))::INT AS rank_in_store
FROM staff e LEFT JOIN served peer ON peer.store_id = e.store_id AND peer.employee_id != e.employee_id
GROUP BY 1, 2, 3, 4
