-- Moves between consecutive handling statuses of each instance.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM approval_events WHERE handled_at IS NOT NULL),
m AS (SELECT instance, lag(status_name) OVER (PARTITION BY instance ORDER BY handled_at, event_id) AS from_status,
             status_name AS to_status FROM e)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT instance) AS BIGINT) AS instances
FROM m GROUP BY 1, 2
