SELECT *, count(*) AS row_count, if(code IS NULL, 'null key', 'repeated') AS problem
FROM (
    SELECT 'coffee' AS table_name, usda_code AS code, year, attribute FROM stage_coffee
    UNION ALL SELECT 'population', iso3, year, NULL FROM stage_population
    UNION ALL SELECT 'crosswalk', usda_code, NULL, NULL FROM stage_crosswalk
    UNION ALL SELECT 'country_list', iso3, NULL, NULL FROM country_rows
)
GROUP BY table_name, code, year, attribute
HAVING code IS NULL OR count(*) > 1
