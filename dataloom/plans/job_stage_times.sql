-- Per job and step: runs, failures, unknown, seconds and last start.
WITH r AS (SELECT DISTINCT ON (id) * FROM exec_log)
SELECT job, step, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE trim(sql_status) = '失败') AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE sql_status IS NULL) AS BIGINT) AS unknown,
       sum(seconds) AS total_seconds, max(seconds) AS max_seconds, max(begin_time) AS last_begin
FROM r GROUP BY job, step
