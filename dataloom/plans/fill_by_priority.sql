-- Priority fill written as nine sequential updates, each reading the previous state.
WITH src AS (SELECT DISTINCT * FROM code_sources),
s1 AS (SELECT * FROM src WHERE source_no = 1 AND code IS NOT NULL
       AND code IN (SELECT code FROM src WHERE source_no = 1 AND code IS NOT NULL GROUP BY code HAVING count(*) = 1)),
p0 AS (SELECT licence, prj_name, sub_prj_name, address, planning_permit, date_of_issue, contract_price,
              CAST(NULL AS VARCHAR) AS prj_code_auto, CAST(NULL AS VARCHAR) AS sub_prj_code_auto,
              prj_code_force, sub_prj_code_force FROM permits),
c1 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, CASE WHEN code LIKE '%FS%' THEN substr(code, 1, 30) ELSE substr(code, 1, 24) END AS prj, code AS sub FROM s1 WHERE code NOT LIKE '%FS%') GROUP BY licence),
p1 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL THEN 1 END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p0 p LEFT JOIN c1 c ON c.licence = p.licence),
c2 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, CASE WHEN code LIKE '%FS%' THEN substr(code, 1, 30) ELSE substr(code, 1, 24) END AS prj, code AS sub FROM s1 WHERE code LIKE '%FS%') GROUP BY licence),
p2 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL THEN 2 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p1 p LEFT JOIN c2 c ON c.licence = p.licence),
c3 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, CASE WHEN code LIKE '%FS%' THEN substr(code, 1, 30) ELSE substr(code, 1, 24) END AS prj, code AS sub FROM src WHERE source_no = 2 AND code IS NOT NULL AND code NOT LIKE '%FS%') GROUP BY licence),
p3 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN 3 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p2 p LEFT JOIN c3 c ON c.licence = p.licence),
c4 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, CASE WHEN code LIKE '%FS%' THEN substr(code, 1, 30) ELSE substr(code, 1, 24) END AS prj, code AS sub FROM src WHERE source_no = 2 AND code IS NOT NULL AND code LIKE '%FS%') GROUP BY licence),
p4 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN 4 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p3 p LEFT JOIN c4 c ON c.licence = p.licence),
c5 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, prj_code AS prj, sub_prj_code AS sub FROM src WHERE source_no = 3) GROUP BY licence),
p5 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN 5 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p4 p LEFT JOIN c5 c ON c.licence = p.licence),
c6 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, prj_code AS prj, sub_prj_code AS sub FROM src WHERE source_no = 4) GROUP BY licence),
p6 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN 6 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p5 p LEFT JOIN c6 c ON c.licence = p.licence),
c7 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, prj_code AS prj, sub_prj_code AS sub FROM src WHERE source_no = 5) GROUP BY licence),
p7 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN 7 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p6 p LEFT JOIN c7 c ON c.licence = p.licence),
c8 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, prj_code AS prj, sub_prj_code AS sub FROM src WHERE source_no = 6 AND prj_code IS NOT NULL) GROUP BY licence),
p8 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL AND p.sub_prj_code_auto IS NULL THEN 8 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p7 p LEFT JOIN c8 c ON c.licence = p.licence),
c9 AS (SELECT licence, count(*) AS n, min(prj) AS prj, min(sub) AS sub FROM (SELECT DISTINCT licence, prj_code AS prj, sub_prj_code AS sub FROM src WHERE source_no = 9 AND sub_prj_code IS NOT NULL) GROUP BY licence),
p9 AS (SELECT p.licence, p.prj_name, p.sub_prj_name, p.address, p.planning_permit, p.date_of_issue, p.contract_price,
        CASE WHEN c.licence IS NOT NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.prj END) ELSE p.prj_code_auto END AS prj_code_auto,
        CASE WHEN c.licence IS NOT NULL THEN (CASE WHEN c.n > 1 THEN error('conflicting code matches for licence ' || p.licence) ELSE c.sub END) ELSE p.sub_prj_code_auto END AS sub_prj_code_auto,
        CASE WHEN c.licence IS NOT NULL THEN 9 ELSE p.auto_rule END AS auto_rule,
        p.prj_code_force, p.sub_prj_code_force
    FROM p8 p LEFT JOIN c9 c ON c.licence = p.licence)
SELECT licence, prj_name, sub_prj_name, address, planning_permit, date_of_issue, contract_price,
       prj_code_auto, sub_prj_code_auto, prj_code_force, sub_prj_code_force FROM p9
