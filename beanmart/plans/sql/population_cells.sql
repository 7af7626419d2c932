-- Each population cell that is not missing, beside what it reads as.
SELECT
    p.*,
    CASE WHEN NOT list_contains(markers, country_code)
         THEN upper(regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) END AS iso3,
    CASE WHEN NOT list_contains(markers, country_name) THEN country_name END AS country_name_src,
    CASE WHEN regexp_full_match(cell, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
         THEN try_cast(trunc(try_cast(cell AS DECIMAL(38, 12))) AS BIGINT) END AS population
FROM population_long p
JOIN missing_markers ON true
WHERE NOT list_contains(markers, cell)
