-- Work items whose newest run failed, with the last success before it.
WITH r AS (SELECT DISTINCT ON (id) * FROM exec_log),
n AS (SELECT *, row_number() OVER (PARTITION BY job, work_id ORDER BY begin_time DESC NULLS LAST, id DESC) AS rn FROM r),
f AS (SELECT * FROM n WHERE rn = 1 AND trim(sql_status) = '失败')
SELECT f.job, f.work_id, f.step, f.id AS failed_id, f.begin_time AS failed_at, f.sql_log,
       (SELECT max(s.begin_time) FROM r s WHERE s.job = f.job AND s.work_id = f.work_id
          AND trim(s.sql_status) = '成功' AND s.begin_time < f.begin_time) AS last_success_at
FROM f
