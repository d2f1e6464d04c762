-- Licences with no project code after the whole linkage.
WITH l AS ({link_records}), o AS (
    SELECT *, row_number() OVER (PARTITION BY licence ORDER BY prj_name NULLS LAST, sub_prj_name NULLS LAST, address NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY licence) AS n
    FROM l WHERE prj_code_auto IS NULL AND prj_code_force IS NULL
)
SELECT licence, prj_name, sub_prj_name, address, CAST(n AS BIGINT) AS rows FROM o WHERE rn = 1
