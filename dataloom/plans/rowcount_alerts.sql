-- Row-count alerts at 2024-03-31 23:59:59 UTC, stable_share 1.0, written with
-- ranking windows as an independent statement of the monitor's rules.
WITH recent AS (
    SELECT DISTINCT ON (id) id, table_id, table_name, row_count, create_time
    FROM row_snapshots
    WHERE row_count IS NOT NULL
      AND create_time > TIMESTAMPTZ '2024-03-23 23:59:59+00'
      AND table_name NOT LIKE 'dwd%'
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY table_name ORDER BY create_time DESC, id DESC) AS rn,
           count(*) OVER (PARTITION BY table_name) AS n,
           max(row_count) OVER (PARTITION BY table_name) AS mx
    FROM recent
), shares AS (
    SELECT table_name, count(*) FILTER (WHERE row_count = mx) AS at_peak, max(n) AS n
    FROM ordered GROUP BY table_name
), newest AS (
    SELECT * FROM ordered WHERE rn = 1
), first_diff AS (
    SELECT o.table_name, min(o.rn) AS rn
    FROM ordered o JOIN newest w ON o.table_name = w.table_name
    WHERE o.row_count <> w.row_count
    GROUP BY o.table_name
), prev AS (
    SELECT table_name, row_count AS prev_count FROM ordered WHERE rn = 2
), rules AS (
    SELECT DISTINCT table_name, drop_threshold, rise_threshold FROM check_rules
), base AS (
    SELECT w.id, w.table_id, w.table_name, w.create_time, w.row_count, p.prev_count,
           CAST(CASE WHEN f.rn IS NULL THEN w.n - 1 ELSE f.rn - 2 END AS BIGINT) AS streak,
           abs(w.row_count - p.prev_count) / p.prev_count * 100 AS pct
    FROM newest w
    JOIN shares s ON s.table_name = w.table_name
    LEFT JOIN first_diff f ON f.table_name = w.table_name
    LEFT JOIN prev p ON p.table_name = w.table_name
    WHERE s.at_peak * 1.0 / s.n < 1.0
)
SELECT b.id, b.table_id, b.table_name, b.streak,
       CASE WHEN b.streak > 0 OR b.prev_count IS NULL OR b.row_count <= b.prev_count THEN 0.0
            WHEN b.prev_count = 0 THEN NULL
            WHEN r.rise_threshold IS NOT NULL AND b.pct >= r.rise_threshold THEN b.pct
            ELSE 0.0 END AS rise_pct,
       CASE WHEN b.streak > 0 OR b.prev_count IS NULL OR b.row_count >= b.prev_count THEN 0.0
            WHEN r.drop_threshold IS NOT NULL AND b.pct >= r.drop_threshold THEN b.pct
            ELSE 0.0 END AS drop_pct,
       b.create_time, b.row_count, r.drop_threshold, r.rise_threshold
FROM base b JOIN rules r ON r.table_name = b.table_name
