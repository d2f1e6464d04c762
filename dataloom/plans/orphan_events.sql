-- Events of instances that do not exist.
SELECT DISTINCT ON (event_id) event_id, instance, status_name, handled_at FROM approval_events
WHERE instance NOT IN (SELECT instance FROM approval_items)
