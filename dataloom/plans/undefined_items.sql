-- Instances pointing at a missing item definition.
SELECT DISTINCT ON (instance) instance, project, process, process_version, item, item_version
FROM approval_items i
WHERE NOT EXISTS (SELECT 1 FROM item_defs d WHERE d.process = i.process AND d.process_version = i.process_version
                  AND d.item = i.item AND d.item_version = i.item_version)
