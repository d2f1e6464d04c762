-- The 50 slowest runs.
WITH r AS (SELECT DISTINCT ON (id) id, job, work_id, step, begin_time, seconds FROM exec_log WHERE seconds IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, id) AS INTEGER) AS pos, id, job, work_id, step, begin_time, seconds
FROM r ORDER BY seconds DESC, id LIMIT 50
