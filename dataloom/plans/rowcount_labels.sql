-- Snapshots of 2024-03-31 (UTC) stamped with their table's alert label.
WITH alerts AS (
    {rowcount_alerts}
), labels AS (
    SELECT table_name,
           CASE WHEN bool_or(drop_pct > 0) THEN 'today_less'
                WHEN bool_or(rise_pct > 0) THEN 'today_more'
                WHEN max(streak) > 1 THEN 'equal_' || CAST(max(streak) AS VARCHAR) END AS label
    FROM alerts GROUP BY table_name
)
SELECT s.id, s.table_id, s.table_name, s.row_count, s.create_time, s.table_comments,
       CASE WHEN l.label IS NOT NULL AND CAST(s.create_time AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-31'
            THEN l.label ELSE s.warning_type END AS warning_type
FROM row_snapshots s LEFT JOIN labels l ON l.table_name = s.table_name
