SELECT
    country_code, market_year, attribute_description, reported_value,
    CASE WHEN usda_code IS NULL THEN 'missing code'
         WHEN year IS NULL THEN if(year_is_missing, 'missing year', 'bad year')
         ELSE if(value_is_missing, 'missing value', 'bad value') END AS reason,
    usda_code IS NULL OR year IS NULL AS dropped
FROM coffee_cells
WHERE usda_code IS NULL OR year IS NULL OR value IS NULL
