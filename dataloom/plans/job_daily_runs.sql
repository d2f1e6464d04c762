-- Per job and UTC day: runs, failures, work items, rows processed and seconds.
WITH r AS (SELECT DISTINCT ON (id) * FROM exec_log WHERE begin_time IS NOT NULL)
SELECT job, CAST(begin_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE trim(sql_status) = '失败') AS BIGINT) AS failures,
       CAST(count(DISTINCT work_id) AS BIGINT) AS work_items,
       CAST(coalesce(sum(tab_counts), 0) AS BIGINT) AS rows_processed,
       coalesce(sum(seconds), 0.0) AS seconds
FROM r GROUP BY 1, 2
