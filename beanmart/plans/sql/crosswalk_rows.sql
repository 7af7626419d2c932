-- Every row of the crosswalk, cleaned.
SELECT
    line_no,
    CASE WHEN NOT list_contains(markers, x.usda_code)
         THEN upper(regexp_replace(x.usda_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) END AS usda_code,
    CASE WHEN NOT list_contains(markers, x.usda_name) THEN x.usda_name END AS usda_name,
    CASE WHEN NOT list_contains(markers, x.iso3)
         THEN upper(regexp_replace(x.iso3, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) END AS iso3,
    CASE WHEN NOT list_contains(markers, x.note) THEN x.note END AS note
FROM code_crosswalk x
JOIN missing_markers ON true
