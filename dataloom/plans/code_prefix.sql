-- Project code of every distinct code by the FS rule.
SELECT DISTINCT code, CASE WHEN code LIKE '%FS%' THEN substr(code, 1, 30) ELSE substr(code, 1, 24) END AS prj_code
FROM code_sources WHERE code IS NOT NULL
