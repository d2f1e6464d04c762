-- Per table and UTC day: snapshots, last count of the day, previous counted day's last count, change in percent.
WITH s AS (
    SELECT DISTINCT ON (id) * FROM row_snapshots WHERE row_count IS NOT NULL
), d AS (
    SELECT table_name, CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS snapshots,
           arg_max(row_count, (create_time, id)) AS last_count
    FROM s GROUP BY 1, 2
), w AS (
    SELECT *, lag(last_count) OVER (PARTITION BY table_name ORDER BY day) AS prev_count FROM d
)
SELECT table_name, day, CAST(snapshots AS BIGINT) AS snapshots, last_count, prev_count,
       CASE WHEN prev_count IS NULL OR prev_count = 0 THEN NULL
            ELSE (last_count - prev_count) / prev_count * 100 END AS change_pct
FROM w
