-- Row-count alerts as of every day end (23:59:59 UTC) from 2024-03-01 to 2024-03-31, stable_share 1.0.
WITH runs AS (
    SELECT CAST(d AS DATE) + INTERVAL 86399 SECOND AS run_end
    FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
), runs_tz AS (
    SELECT CAST(strftime(run_end, '%Y-%m-%d %H:%M:%S') || '+00' AS TIMESTAMPTZ) AS as_of FROM runs
), recent AS (
    SELECT DISTINCT r.as_of, s.id, s.table_id, s.table_name, s.row_count, s.create_time
    FROM row_snapshots s JOIN runs_tz r
      ON s.create_time > r.as_of - INTERVAL 8 DAY AND s.create_time <= r.as_of
    WHERE s.row_count IS NOT NULL AND s.table_name NOT LIKE 'dwd%'
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY as_of, table_name ORDER BY create_time DESC, id DESC) AS rn,
           count(*) OVER (PARTITION BY as_of, table_name) AS n,
           max(row_count) OVER (PARTITION BY as_of, table_name) AS mx
    FROM recent
), shares AS (
    SELECT as_of, table_name, count(*) FILTER (WHERE row_count = mx) AS at_peak, max(n) AS n
    FROM ordered GROUP BY as_of, table_name
), newest AS (
    SELECT * FROM ordered WHERE rn = 1
), first_diff AS (
    SELECT o.as_of, o.table_name, min(o.rn) AS rn
    FROM ordered o JOIN newest w ON o.as_of = w.as_of AND o.table_name = w.table_name
    WHERE o.row_count <> w.row_count
    GROUP BY o.as_of, o.table_name
), prev AS (
    SELECT as_of, table_name, row_count AS prev_count FROM ordered WHERE rn = 2
), rules AS (
    SELECT DISTINCT table_name, drop_threshold, rise_threshold FROM check_rules
), base AS (
    SELECT w.as_of, w.id, w.table_id, w.table_name, w.create_time, w.row_count, p.prev_count,
           CAST(CASE WHEN f.rn IS NULL THEN w.n - 1 ELSE f.rn - 2 END AS BIGINT) AS streak,
           abs(w.row_count - p.prev_count) / p.prev_count * 100 AS pct
    FROM newest w
    JOIN shares s ON s.as_of = w.as_of AND s.table_name = w.table_name
    LEFT JOIN first_diff f ON f.as_of = w.as_of AND f.table_name = w.table_name
    LEFT JOIN prev p ON p.as_of = w.as_of AND p.table_name = w.table_name
    WHERE s.at_peak * 1.0 / s.n < 1.0
)
SELECT b.as_of, b.id, b.table_id, b.table_name, b.streak,
       CASE WHEN b.streak > 0 OR b.prev_count IS NULL OR b.row_count <= b.prev_count THEN 0.0
            WHEN b.prev_count = 0 THEN NULL
            WHEN r.rise_threshold IS NOT NULL AND b.pct >= r.rise_threshold THEN b.pct
            ELSE 0.0 END AS rise_pct,
       CASE WHEN b.streak > 0 OR b.prev_count IS NULL OR b.row_count >= b.prev_count THEN 0.0
            WHEN r.drop_threshold IS NOT NULL AND b.pct >= r.drop_threshold THEN b.pct
            ELSE 0.0 END AS drop_pct,
       b.create_time, b.row_count, r.drop_threshold, r.rise_threshold
FROM base b JOIN rules r ON r.table_name = b.table_name
