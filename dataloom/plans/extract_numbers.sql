-- Every unsigned number in the building-scale text.
WITH m AS (SELECT licence, regexp_extract_all(scale_desc, '[0-9]+(?:\.[0-9]+)?') AS nums FROM permits WHERE scale_desc IS NOT NULL),
u AS (SELECT licence, unnest(nums) AS number, generate_subscripts(nums, 1) AS pos FROM m)
SELECT licence, CAST(pos AS INTEGER) AS pos, number, CAST(number AS DOUBLE) AS value FROM u
