-- Licence and planning permit reduced to ASCII digits.
SELECT licence, regexp_replace(licence, '[^0-9]', '', 'g') AS licence_digits, planning_permit,
       regexp_replace(planning_permit, '[^0-9]', '', 'g') AS permit_digits
FROM permits
