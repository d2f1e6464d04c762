-- Project names held by more than one project code.
WITH p AS (SELECT DISTINCT prj_code, prj_name FROM registry)
SELECT prj_name, CAST(count(*) AS BIGINT) AS codes, min(prj_code) AS chosen, CAST(length(prj_name) AS INTEGER) AS name_length
FROM p GROUP BY prj_name HAVING count(*) > 1
