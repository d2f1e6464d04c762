-- The 10 most written tables, ties to the first seen.
WITH c AS (SELECT work_table, count(DISTINCT id) AS cnt, min(id) AS first_id FROM exec_log
           WHERE work_table IS NOT NULL GROUP BY work_table)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, first_id) AS INTEGER) AS rank, work_table, CAST(cnt AS BIGINT) AS count
FROM c ORDER BY cnt DESC, first_id LIMIT 10
