-- Ragged form fields forced onto fixed columns.
SELECT licence,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'structure') THEN extra['structure'] ELSE '' END AS structure,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'fund_source') THEN extra['fund_source'] ELSE '' END AS fund_source,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'builder') THEN extra['builder'] ELSE '' END AS builder,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'supervisor') THEN extra['supervisor'] ELSE '' END AS supervisor,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'designer') THEN extra['designer'] ELSE '' END AS designer,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'green_level') THEN extra['green_level'] ELSE '' END AS green_level,
  CASE WHEN extra IS NOT NULL AND list_contains(map_keys(extra), 'survey_unit') THEN extra['survey_unit'] ELSE '' END AS survey_unit
FROM permits
