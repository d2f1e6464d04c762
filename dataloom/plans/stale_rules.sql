-- Ruled tables whose newest snapshot up to 2024-03-31 23:59:59 UTC is more than 24 hours old, or missing.
WITH last AS (
    SELECT table_name, max(create_time) AS last_time FROM row_snapshots
    WHERE create_time <= TIMESTAMPTZ '2024-03-31 23:59:59+00' GROUP BY table_name
)
SELECT r.table_name, l.last_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-03-31 23:59:59+00') - epoch_us(l.last_time)) / 3600000000) AS BIGINT) AS hours_stale
FROM (SELECT DISTINCT table_name FROM check_rules) r LEFT JOIN last l USING (table_name)
WHERE l.last_time IS NULL OR l.last_time < TIMESTAMPTZ '2024-03-30 23:59:59+00'
