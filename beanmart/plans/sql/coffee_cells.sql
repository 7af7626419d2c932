-- The raw coffee rows of the four volumes, each beside what its cells read as.
SELECT
    * EXCLUDE (year_number, value_number),
    CASE WHEN year_number = floor(year_number) THEN try_cast(year_number AS INTEGER) END AS year,
    CASE WHEN isfinite(value_number) THEN value_number END AS value
FROM (
    SELECT
        r.*,
        CASE WHEN NOT list_contains(markers, country_code)
             THEN upper(regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) END AS usda_code,
        CASE WHEN NOT list_contains(markers, country_name) THEN country_name END AS usda_name,
        coalesce(list_contains(markers, market_year), true) AS year_is_missing,
        coalesce(list_contains(markers, reported_value), true) AS value_is_missing,
        CASE WHEN regexp_full_match(market_year, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
             THEN try_cast(market_year AS DOUBLE) END AS year_number,
        CASE WHEN regexp_full_match(reported_value, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
             THEN try_cast(reported_value AS DOUBLE) END AS value_number
    FROM coffee_reports r
    JOIN missing_markers ON true
    WHERE attribute_description IN ('Domestic Consumption', 'Production', 'Imports', 'Exports')
)
