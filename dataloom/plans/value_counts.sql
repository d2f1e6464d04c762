-- Runs per status value as stored.
SELECT sql_status, CAST(count(DISTINCT id) AS BIGINT) AS count FROM exec_log GROUP BY sql_status
