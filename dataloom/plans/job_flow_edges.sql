-- Start -> stages in step order -> end, per job, from the newest successful run of each work item.
WITH r AS (SELECT DISTINCT ON (id) * FROM exec_log WHERE sql_status = '成功'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job, work_id ORDER BY begin_time DESC NULLS LAST, id DESC) AS rn
                     FROM r) WHERE rn = 1),
s AS (SELECT DISTINCT job, step FROM k WHERE step IS NOT NULL),
o AS (SELECT job, 'stage:' || step AS node_key,
             row_number() OVER (PARTITION BY job ORDER BY step) AS rn,
             lead('stage:' || step) OVER (PARTITION BY job ORDER BY step) AS nxt FROM s)
SELECT job, 'start' AS from_key, node_key AS to_key FROM o WHERE rn = 1
UNION ALL
SELECT job, node_key, coalesce(nxt, 'end') FROM o
