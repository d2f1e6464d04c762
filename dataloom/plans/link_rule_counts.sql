-- Rows filled by each linkage rule.
WITH l AS ({link_records})
SELECT 'auto' AS "column", auto_rule AS rule, CAST(count(*) AS BIGINT) AS permits FROM l WHERE auto_rule IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'prj_force', prj_rule, CAST(count(*) AS BIGINT) FROM l WHERE prj_rule IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sub_force', sub_rule, CAST(count(*) AS BIGINT) FROM l WHERE sub_rule IS NOT NULL GROUP BY 2
