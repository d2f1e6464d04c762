-- Share of each table's recent snapshots (as_of 2024-03-31 23:59:59 UTC, 7 whole days) at its largest count.
WITH recent AS (
    SELECT DISTINCT ON (id) * FROM row_snapshots
    WHERE row_count IS NOT NULL AND create_time > TIMESTAMPTZ '2024-03-23 23:59:59+00'
      AND table_name NOT LIKE 'dwd%'
), m AS (
    SELECT table_name, max(row_count) AS mx, count(*) AS n FROM recent GROUP BY table_name
)
SELECT r.table_name, CAST(m.n AS BIGINT) AS snapshots,
       CAST(count(*) FILTER (WHERE r.row_count = m.mx) AS BIGINT) AS at_peak,
       count(*) FILTER (WHERE r.row_count = m.mx) / m.n AS peak_share, m.mx AS max_count
FROM recent r JOIN m USING (table_name)
GROUP BY r.table_name, m.n, m.mx
