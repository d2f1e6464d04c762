-- Instances per stage and current status.
SELECT stage_no, stage_name, status_name, CAST(count(*) AS BIGINT) AS instances
FROM ({latest_status}) GROUP BY 1, 2, 3
