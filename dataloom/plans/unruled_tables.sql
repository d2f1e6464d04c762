-- Tables with snapshots but no rule of exactly their name.
SELECT table_name, CAST(count(DISTINCT id) AS BIGINT) AS snapshots, max(create_time) AS last_time
FROM row_snapshots
WHERE table_name NOT IN (SELECT table_name FROM check_rules WHERE table_name IS NOT NULL)
GROUP BY table_name
