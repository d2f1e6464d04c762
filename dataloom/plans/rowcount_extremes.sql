-- Per table and day: rank of the day's last count and whether it is a record low.
WITH daily AS (
    SELECT table_name, CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS day, arg_max(row_count, (create_time, id)) AS last_count
    FROM row_snapshots WHERE row_count IS NOT NULL GROUP BY ALL
)
SELECT d.table_name, d.day, d.last_count,
       1 + (SELECT count(DISTINCT o.last_count) FROM daily o WHERE o.table_name = d.table_name AND o.last_count > d.last_count) AS size_rank,
       (SELECT min(o.last_count) FROM daily o WHERE o.table_name = d.table_name AND o.day <= d.day) AS lowest_so_far,
       coalesce(d.last_count < (SELECT min(o.last_count) FROM daily o WHERE o.table_name = d.table_name AND o.day < d.day), false) AS record_low
FROM daily d
