-- Every row of the country file, cleaned.
SELECT
    line_no, iso2, iso3,
    CASE WHEN numbers[1] = floor(numbers[1]) THEN try_cast(numbers[1] AS INTEGER) END AS onu_code,
    country_name,
    CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS lat,
    CASE WHEN isfinite(numbers[3]) THEN numbers[3] END AS lon
FROM (
    SELECT
        line_no,
        CASE WHEN NOT list_contains(markers, iso2_code)
             THEN upper(regexp_replace(iso2_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) END AS iso2,
        CASE WHEN NOT list_contains(markers, iso3_code)
             THEN upper(regexp_replace(iso3_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) END AS iso3,
        CASE WHEN NOT list_contains(markers, label_en) THEN label_en END AS country_name,
        [CASE WHEN regexp_full_match(cell, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
             THEN try_cast(cell AS DOUBLE) END
         FOR cell IN [onu_code, split_part(geo_point_2d, ',', 1), split_part(geo_point_2d, ',', 2)]] AS numbers
    FROM country_list
    JOIN missing_markers ON true
)
