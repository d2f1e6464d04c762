-- Newest event per item instance with its definition and stage.
WITH i AS (SELECT DISTINCT ON (instance) * FROM approval_items),
e AS (SELECT DISTINCT ON (event_id) * FROM approval_events),
d AS (SELECT DISTINCT ON (process, process_version, item, item_version) * FROM item_defs),
s AS (SELECT DISTINCT ON (process, process_version, stage_no) * FROM approval_stages),
j AS (
    SELECT i.project, i.instance, i.department, i.item, d.item_name, d.stage_no, s.stage_name,
           e.event_id, e.status, e.status_name, e.office, e.handler, e.handled_at, e.comment,
           row_number() OVER (PARTITION BY i.project, i.instance
                              ORDER BY e.handled_at DESC NULLS FIRST, e.event_id DESC) AS rn
    FROM i LEFT JOIN e ON e.instance = i.instance
    JOIN d ON d.process = i.process AND d.process_version = i.process_version
          AND d.item = i.item AND d.item_version = i.item_version
    JOIN s ON s.process = i.process AND s.process_version = i.process_version AND s.stage_no = d.stage_no
)
SELECT project, instance, department, item, item_name, stage_no, stage_name, event_id, status, status_name,
       office, handler, handled_at, comment
FROM j WHERE rn = 1
