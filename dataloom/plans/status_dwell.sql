-- Hours spent in each status before the next event.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM approval_events WHERE handled_at IS NOT NULL),
m AS (SELECT status_name, handled_at,
             lead(handled_at) OVER (PARTITION BY instance ORDER BY handled_at, event_id) AS next_at FROM e)
SELECT status_name, CAST(count(*) AS BIGINT) AS waits,
       avg((epoch_us(next_at) - epoch_us(handled_at)) / 3600000000.0) AS avg_hours,
       max((epoch_us(next_at) - epoch_us(handled_at)) / 3600000000.0) AS max_hours
FROM m WHERE next_at IS NOT NULL GROUP BY 1
