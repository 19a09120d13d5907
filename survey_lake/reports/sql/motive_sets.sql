WITH RECURSIVE documents AS @current_documents, items AS (
    SELECT id, '-' || unnest(@labels(rating.motives.negative)) AS item FROM documents
    UNION ALL
    SELECT id, '+' || unnest(@labels(rating.motives.positive)) FROM documents
), total AS (SELECT count(DISTINCT id) AS n FROM items),
singles AS (SELECT id, item, count(*) OVER (PARTITION BY item) / n AS alone FROM items, total),
sets AS (
    SELECT id, item AS motives, item AS last_item, 1 AS size, alone AS by_chance FROM singles
    UNION ALL
    SELECT id, motives || ' | ' || item, item, size + 1, by_chance * alone
    FROM sets JOIN singles USING (id) WHERE item > last_item AND size < 4
)
SELECT motives, size, count(*) AS n_surveys, count(*) / n AS support, count(*) / n / min(by_chance) AS lift
FROM sets, total WHERE size > 1 GROUP BY motives, size, n HAVING count(*) >= 2 AND count(*) >= n / 500
