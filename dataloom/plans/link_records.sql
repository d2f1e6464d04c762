-- The whole linkage: the priority fill above, appended hand-matched rows, then the registry name rules.
{priority_ctes},
appended AS (
    SELECT licence, prj_name, sub_prj_name, address, planning_permit, date_of_issue, contract_price,
           prj_code_auto, sub_prj_code_auto, prj_code_force, sub_prj_code_force, auto_rule FROM p9
    UNION ALL
    SELECT s.licence, NULL, s.sub_prj_name, s.address, NULL, d.date_of_issue, d.contract_price,
           substr(s.code, 1, 24), s.code, NULL, NULL, 10
    FROM code_sources s LEFT JOIN (SELECT DISTINCT licence, date_of_issue, contract_price FROM permits) d
      ON d.licence = s.licence
    WHERE s.source_no = 10
), p AS (
    SELECT *, regexp_replace(sub_prj_name, '[^\p{L}\p{Nd}_]', '', 'g') AS nsub FROM appended
), r AS (
    SELECT *, regexp_replace(sub_prj_name, '[^\p{L}\p{Nd}_]', '', 'g') AS nsub FROM registry
), m AS (
    SELECT p.*,
      CASE WHEN length(p.prj_name) > 3 THEN (SELECT min(prj_code) FROM r WHERE r.prj_name = p.prj_name) END AS m12,
      CASE WHEN length(p.prj_name) <= 3 THEN (SELECT min(prj_code) FROM r WHERE r.prj_name = p.prj_name AND r.address = p.address) END AS m13,
      (SELECT min(prj_code) FROM r WHERE r.planning_permit = p.planning_permit) AS m14,
      (SELECT min(sub_prj_code) FROM r WHERE r.sub_prj_name = p.sub_prj_name AND r.prj_code = p.prj_code_auto) AS m15,
      CASE WHEN p.nsub <> '' THEN (SELECT min(sub_prj_code) FROM r WHERE r.nsub = p.nsub AND r.prj_code = p.prj_code_auto) END AS m16,
      CASE WHEN p.nsub <> '' AND length(p.sub_prj_name) > 10 THEN (SELECT min(sub_prj_code) FROM r WHERE r.nsub = p.nsub) END AS m17,
      CASE WHEN p.nsub <> '' AND length(p.sub_prj_name) <= 10 THEN (SELECT min(sub_prj_code) FROM r WHERE r.nsub = p.nsub AND r.address = p.address) END AS m18
    FROM p
)
SELECT licence, prj_name, sub_prj_name, address, planning_permit, date_of_issue, contract_price,
       prj_code_auto, sub_prj_code_auto,
       coalesce(prj_code_force, m12, m13, m14) AS prj_code_force,
       coalesce(sub_prj_code_force, m15, m16, m17, m18) AS sub_prj_code_force,
       CAST(auto_rule AS INTEGER) AS auto_rule,
       CAST(CASE WHEN prj_code_force IS NOT NULL THEN NULL WHEN m12 IS NOT NULL THEN 12 WHEN m13 IS NOT NULL THEN 13
                 WHEN m14 IS NOT NULL THEN 14 END AS INTEGER) AS prj_rule,
       CAST(CASE WHEN sub_prj_code_force IS NOT NULL THEN NULL WHEN m15 IS NOT NULL THEN 15 WHEN m16 IS NOT NULL THEN 16
                 WHEN m17 IS NOT NULL THEN 17 WHEN m18 IS NOT NULL THEN 18 END AS INTEGER) AS sub_rule
FROM m
