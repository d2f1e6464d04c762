-- One row per form-field entry with whether its value (trimmed) is a plain decimal number.
WITH e AS (
    SELECT licence, unnest(map_keys(extra)) AS key, unnest(map_values(extra)) AS value
    FROM permits WHERE extra IS NOT NULL
)
SELECT licence, key, value,
       CASE WHEN value IS NULL THEN NULL
            ELSE regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') END AS numeric
FROM e
