WITH pages AS (
    SELECT feed_id, day, page, count(*) AS n_requests, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed
    FROM api_pages GROUP BY ALL
)
SELECT feed_id, day, page, sum(n_requests)::BIGINT AS n_requests, sum(n_failed)::BIGINT AS n_failed,
    coalesce(sum(len(records)), 0)::BIGINT AS n_records
FROM pages LEFT JOIN @answered_pages USING (feed_id, day, page)
GROUP BY ROLLUP (feed_id, day, page) HAVING count(*) > 0
