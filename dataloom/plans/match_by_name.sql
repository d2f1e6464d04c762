-- Registry name rules 12-18 over permits as stored; each rule fills a still-empty forced code.
WITH p AS (
    SELECT licence, prj_name, sub_prj_name, address, planning_permit, prj_code_auto, sub_prj_code_auto,
           prj_code_force, sub_prj_code_force,
           regexp_replace(sub_prj_name, '[^\p{L}\p{Nd}_]', '', 'g') AS nsub
    FROM {permit_rows}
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
SELECT licence, prj_name, sub_prj_name, address, planning_permit, prj_code_auto, sub_prj_code_auto,
       coalesce(prj_code_force, m12, m13, m14) AS prj_code_force,
       coalesce(sub_prj_code_force, m15, m16, m17, m18) AS sub_prj_code_force
FROM m
