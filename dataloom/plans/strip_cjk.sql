-- Building-scale text without CJK ideographs U+4E00..U+9FA5.
SELECT licence, regexp_replace(scale_desc, '[一-龥]', '', 'g') AS stripped FROM permits
